SELECT request_id, count(*) FILTER (matches) AS n_listings,
       avg(distance) FILTER (matches) AS avg_distance, avg(price) FILTER (matches) AS avg_price
FROM (
    SELECT *, id <> from_id AND distance <= max_km AS matches
    FROM requests JOIN distances ON from_id = listing_id
)
GROUP BY request_id
