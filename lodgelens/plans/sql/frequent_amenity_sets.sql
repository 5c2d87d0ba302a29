WITH RECURSIVE offered AS (
    SELECT DISTINCT * FROM (SELECT id, unnest(items) AS amenity FROM homes) WHERE amenity <> ''
),
total AS (SELECT count(amenities) AS n FROM listings),
grown(id, amenity_set, last, n_amenities) AS (
    SELECT id, amenity, amenity, 1 FROM offered
    QUALIFY 20 * count(*) OVER (PARTITION BY amenity) >= (SELECT n FROM total)
    UNION ALL
    SELECT id, amenity_set || ',' || amenity, amenity, n_amenities + 1
    FROM grown JOIN offered USING (id) WHERE amenity > last
    QUALIFY 20 * count(*) OVER (PARTITION BY amenity_set, amenity) >= (SELECT n FROM total)
)
SELECT amenity_set, n_amenities, count(*) AS n_listings,
       count(*) / (SELECT n FROM total) AS support
FROM grown GROUP BY amenity_set, n_amenities
