SELECT city, sum(nights)::BIGINT AS nights,
       coalesce(sum(nights) FILTER (n_listings >= 5), 0)::BIGINT AS nights_with_large_hosts
FROM listings JOIN nights USING (id) JOIN portfolios USING (host_id)
GROUP BY city
