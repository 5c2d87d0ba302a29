WITH blanked AS (
    SELECT * REPLACE (nullif(city, '') AS city, nullif(room_type, '') AS room_type) FROM homes
),
rooms AS (
    SELECT city, room_type, floor(avg(price) + 0.5)::BIGINT AS room_avg_price
    FROM blanked GROUP BY ALL
),
cities AS (
    SELECT city, floor(avg(price) + 0.5)::BIGINT AS city_avg_price,
           avg(rate) AS avg_reviews_per_month,
           floor(floor(240 * sum(exact_rate) + 7) / 14)::BIGINT AS nights_per_year,
           sum(yearly_nights * price) AS spend_per_year
    FROM blanked GROUP BY ALL
)
SELECT rooms.*, cities.* EXCLUDE (city)
FROM rooms JOIN cities ON rooms.city IS NOT DISTINCT FROM cities.city
