-- uses: delivered
SELECT dr_no, lon, lat, x, y FROM delivered WHERE source = 'a'
