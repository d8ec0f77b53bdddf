-- Each feed message once, its instants as UTC clock times.
-- uses: records
SELECT * REPLACE (
    make_timestamp(epoch_us(changed_at)) AS changed_at,
    make_timestamp(epoch_us(received_at)) AS received_at
)
FROM records
WHERE source = 'feed'
