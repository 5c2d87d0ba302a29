SELECT host_id, min(host_name) AS host_name, count(*) AS n_listings,
       count(DISTINCT city) AS n_cities
FROM listings GROUP BY host_id
