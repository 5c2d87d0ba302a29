SELECT city, rank, host_id, host_name, income,
       (SELECT avg(n_listings) FROM portfolios) AS avg_listings_per_host,
       (SELECT avg((n_listings > 1)::INT) FROM portfolios) AS multi_listing_share
FROM reported_hosts
