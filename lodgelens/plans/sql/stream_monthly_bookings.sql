SELECT city, date_trunc('month', day)::DATE AS month, count(*) AS n_bookings,
       (3 * coalesce(sum(price), 0))::BIGINT AS spent
FROM (SELECT DISTINCT id, listing_id, day, city, price FROM bookings WHERE day IS NOT NULL)
GROUP BY ALL
