WITH counted AS (
    SELECT items, price / avg(price) OVER (PARTITION BY city, room_type) AS relative
    FROM homes WHERE price > 0 AND amenities IS NOT NULL
),
validated AS (
    SELECT amenity, relative, list_contains(items, amenity) AS has_it
    FROM counted JOIN (SELECT DISTINCT unnest(items) AS amenity FROM counted) ON amenity <> ''
)
SELECT amenity, count(*) FILTER (has_it) AS n_listings,
       avg(relative) FILTER (has_it) AS relative_with,
       avg(relative) FILTER (NOT has_it) AS relative_without,
       relative_with / relative_without AS premium
FROM validated GROUP BY amenity
