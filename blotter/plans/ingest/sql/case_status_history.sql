-- uses: messages
WITH kept AS (
    SELECT dr_no, changed_at, op = 'delete' AS deleted, if(deleted, NULL, status_desc) AS status
    FROM messages
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY dr_no, changed_at)
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY dr_no ORDER BY changed_at)
            - row_number() OVER (PARTITION BY dr_no, deleted, status ORDER BY changed_at) AS run
    FROM kept
)
SELECT
    dr_no,
    min(changed_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY dr_no ORDER BY valid_from) AS valid_to,
    status AS status_desc,
    count(*) AS n_messages
FROM runs
GROUP BY dr_no, deleted, status, run
QUALIFY NOT deleted
