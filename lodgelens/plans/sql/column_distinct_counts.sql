SELECT column_name, count(DISTINCT value) AS n_distinct
FROM (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT l.* REPLACE (homes.price AS price) FROM listings l JOIN homes USING (id))
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
