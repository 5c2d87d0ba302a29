WITH uses AS (
    SELECT unnest(list_distinct(tokens)) AS term, false AS is_after FROM homes
    UNION ALL
    SELECT unnest(list_distinct(tokens)), true FROM current_homes
)
SELECT term, count(*) FILTER (NOT is_after) AS df_before, count(*) FILTER (is_after) AS df_after,
       (SELECT count(tokens) FROM current_homes) / nullif(df_after, 0) AS idf
FROM uses WHERE term <> '' GROUP BY term
