SELECT city, floor(avg(price) + 0.5)::BIGINT AS avg_price FROM homes GROUP BY ALL
