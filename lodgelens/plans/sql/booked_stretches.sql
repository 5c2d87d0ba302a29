SELECT id AS listing_id, min(day) AS first_night, max(day) AS last_night, count(*)::INT AS nights,
       count(*) * price AS revenue
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY id ORDER BY day)::INT AS stretch
    FROM listing_days WHERE booked
)
GROUP BY id, price, stretch
