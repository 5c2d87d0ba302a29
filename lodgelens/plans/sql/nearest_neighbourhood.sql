WITH outside AS (SELECT * FROM located ANTI JOIN drawn USING (id)),
offsets AS (
    SELECT id, neighbourhood, (x0 - lon) * cos(radians(lat)) AS x, y0 - lat AS y,
           (x1 - x0) * cos(radians(lat)) AS dx, y1 - y0 AS dy
    FROM outside JOIN edges ON lat BETWEEN least(y0, y1) - 0.01 AND greatest(y0, y1) + 0.01
    WHERE neighbourhood IS NOT NULL
),
nearest AS (
    SELECT id, neighbourhood,
           floor(111226 * sqrt((x + t * dx) ** 2 + (y + t * dy) ** 2) + 0.5)::INT AS distance_m
    FROM (
        SELECT *, least(1, greatest(0, -(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0))) AS t
        FROM offsets
    )
    WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbourhood) = 1
)
SELECT id, neighbourhood, distance_m FROM outside LEFT JOIN nearest USING (id)
