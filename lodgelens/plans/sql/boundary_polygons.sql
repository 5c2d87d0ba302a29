WITH boxes AS (
    SELECT city, feature_no, polygon_no,
           min(y0) AS min_lat, max(y0) AS max_lat, min(x0) AS min_lon, max(x0) AS max_lon
    FROM edges GROUP BY ALL
)
SELECT * REPLACE (
    list_transform(rings, lambda ring: list_transform(ring, lambda vertex: vertex[1:2])) AS rings
)
FROM polygons JOIN boxes USING (city, feature_no, polygon_no)
