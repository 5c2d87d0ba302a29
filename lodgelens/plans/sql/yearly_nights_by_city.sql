SELECT city, floor(floor(240 * sum(exact_rate) + 7) / 14)::BIGINT AS nights FROM homes GROUP BY ALL
