WITH all_rows AS (
    SELECT 'calendar_days' AS table_name, json_array(listing_id, date) AS key, listing_id,
           to_json(calendar_days) AS whole
    FROM calendar_days
    UNION ALL
    SELECT 'reviews', json_array(id), listing_id, to_json(reviews) FROM reviews
    UNION ALL
    SELECT 'neighbourhood_map', json_array(id), id, to_json(neighbourhood_map)
    FROM neighbourhood_map
),
validated AS (
    SELECT *, listing_id IN (SELECT id FROM listings) AS known,
           count(DISTINCT whole) OVER (PARTITION BY table_name, key) > 1 AS conflicting
    FROM all_rows
)
SELECT table_name, count(key) AS n_rows, count(*) FILTER (NOT known) AS n_orphan_rows,
       count(key) - count(DISTINCT key) AS n_surplus_rows,
       count(DISTINCT key) FILTER (conflicting) AS n_conflicting_keys,
       (SELECT count(*) FROM listings) - count(DISTINCT listing_id) FILTER (known)
           AS n_uncovered_listings
FROM (VALUES ('calendar_days'), ('reviews'), ('neighbourhood_map')) audited(table_name)
LEFT JOIN validated USING (table_name)
GROUP BY table_name
