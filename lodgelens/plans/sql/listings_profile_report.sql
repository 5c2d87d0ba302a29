WITH cells AS (
    FROM (
        SELECT nullif(COLUMNS(*)::VARCHAR, '')
        FROM (SELECT l.* REPLACE (homes.price AS price) FROM listings l JOIN homes USING (id))
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT 'column' AS section, column_name AS name, count(DISTINCT value) AS n_distinct
FROM cells GROUP BY column_name
UNION ALL
SELECT 'city', city, count(*) OVER () FROM (SELECT DISTINCT nullif(city, '') AS city FROM listings)
