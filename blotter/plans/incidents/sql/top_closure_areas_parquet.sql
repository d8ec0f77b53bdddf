-- uses: top_closure_areas
SELECT * FROM top_closure_areas
