WITH ring_areas AS (
    SELECT city, neighbourhood, feature_no, polygon_no, min(y0) AS south, max(y0) AS north,
           abs(fsum((x1 - x0) * (y0 + y1))) * if(ring_no = 1, 0.5, -0.5) AS square_degrees
    FROM edges WHERE neighbourhood IS NOT NULL
    GROUP BY city, neighbourhood, feature_no, polygon_no, ring_no
),
polygon_areas AS (
    SELECT city, neighbourhood,
           sum(square_degrees) * 111.226 ** 2 * cos(radians((min(south) + max(north)) / 2)) AS area
    FROM ring_areas GROUP BY city, neighbourhood, feature_no, polygon_no
),
areas AS (SELECT city, neighbourhood, sum(area) AS area_km2 FROM polygon_areas GROUP BY ALL)
SELECT city, neighbourhood, area_km2, count(DISTINCT id) AS n_listings,
       CASE WHEN area_km2 > 0 THEN n_listings / area_km2 END AS listings_per_km2
FROM areas LEFT JOIN drawn USING (city, neighbourhood) GROUP BY city, neighbourhood, area_km2
