SELECT city, count(*) AS n_listings, floor(avg(price) + 0.5)::BIGINT AS avg_price,
       floor(floor(240 * sum(exact_rate) + 7) / 14)::BIGINT AS nights_per_year
FROM current_homes GROUP BY city
