-- uses: delivered, spot_divisions
SELECT row_number() OVER (ORDER BY max(km) DESC, dr_no)::INT AS rank, dr_no, max(km) AS distance_km
FROM delivered JOIN spot_divisions USING (x, y, division)
WHERE located
GROUP BY dr_no
QUALIFY rank <= 20
