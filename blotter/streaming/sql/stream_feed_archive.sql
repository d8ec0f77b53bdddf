-- uses: messages
SELECT
    received_at::DATE AS received_date,
    count(*) AS n_messages,
    count(DISTINCT dr_no) AS n_records,
    count(*) FILTER (op = 'delete') AS n_deletes,
    count(*) FILTER (received_at > changed_at + INTERVAL 72 HOURS) AS n_late
FROM messages
GROUP BY ALL
