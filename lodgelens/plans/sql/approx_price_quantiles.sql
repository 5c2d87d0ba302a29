SELECT city, count(*) AS n_bookings, quantile_disc(price, 0.1) AS p10,
       quantile_disc(price, 0.5) AS p50, quantile_disc(price, 0.9) AS p90,
       quantile_disc(price, 0.99) AS p99
FROM bookings WHERE price IS NOT NULL GROUP BY city
