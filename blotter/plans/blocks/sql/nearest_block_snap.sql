-- uses: locations, spot_regions, block_edges
WITH lost AS (
    SELECT * FROM locations ANTI JOIN (SELECT * FROM spot_regions WHERE kind = 'block') USING (x, y)
),
gaps AS (
    SELECT
        x,
        y,
        block_id,
        least(1, greatest(0,
            ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2)
        )) AS along,
        sqrt((x - x1 - along * (x2 - x1)) ** 2 + (y - y1 - along * (y2 - y1)) ** 2) AS gap
    FROM lost, block_edges
    WHERE gap <= 1 / 256
),
nearest AS (
    SELECT x, y, min(block_id) AS block_id, if(min(gap) < 1e-12, 0, min(gap)) AS distance_deg
    FROM (SELECT * FROM gaps QUALIFY gap <= min(gap) OVER (PARTITION BY x, y) + 1e-12)
    GROUP BY x, y
    HAVING min(gap) <= 1 / 512
)
SELECT x AS lon, y AS lat, n, block_id, distance_deg FROM lost LEFT JOIN nearest USING (x, y)
