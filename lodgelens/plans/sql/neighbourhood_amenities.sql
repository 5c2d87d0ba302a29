WITH offered AS (SELECT DISTINCT id, unnest(items) AS amenity FROM homes),
members AS (
    SELECT *, count(*) OVER (PARTITION BY neighbourhood) AS n_here
    FROM (SELECT DISTINCT id, neighbourhood FROM neighbourhood_map WHERE neighbourhood IS NOT NULL)
    WHERE id IN (SELECT id FROM listings WHERE amenities IS NOT NULL)
),
overall AS (
    SELECT amenity, count(*) / (SELECT count(amenities) FROM listings) AS overall_share
    FROM offered WHERE amenity <> '' GROUP BY amenity
)
SELECT neighbourhood, amenity, count(*) AS n_listings, n_listings / n_here AS share,
       share / overall_share AS lift
FROM members JOIN offered USING (id) JOIN overall USING (amenity)
GROUP BY neighbourhood, amenity, n_here, overall_share
