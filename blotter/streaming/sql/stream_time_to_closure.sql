-- uses: messages
WITH relevant AS (SELECT * FROM messages WHERE op <> 'delete' AND status_desc IS NOT NULL)
SELECT
    opening.dr_no,
    opening.area_name,
    opening.changed_at AS opened_at,
    min(closing.changed_at) AS closed_at,
    (epoch_us(closed_at) - epoch_us(opened_at)) / 86400e6 AS days_to_close
FROM (
    SELECT * FROM relevant WHERE NOT closed
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, feed_id) = 1
) opening
LEFT JOIN relevant closing ON closing.dr_no = opening.dr_no AND closing.closed
    AND (closing.changed_at, closing.feed_id) > (opening.changed_at, opening.feed_id)
GROUP BY 1, 2, 3
