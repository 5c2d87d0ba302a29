SELECT city, room_type, count(*) AS n_listings, coalesce(sum(nights), 0)::BIGINT AS nights,
       coalesce(sum(price * nights), 0)::BIGINT AS income
FROM homes LEFT JOIN nights USING (id)
WHERE city = (SELECT coalesce(min(city) FILTER (contains(city, chr(39))), min(city)) FROM listings)
GROUP BY ALL
