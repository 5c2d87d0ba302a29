WITH shares AS (SELECT id, avg(booked::INT) AS share FROM listing_days GROUP BY id),
cities AS (
    SELECT city, sum(yearly_nights * 3) AS nights_by_rate,
           coalesce(sum(365 * share), 0) AS nights_by_calendar
    FROM homes LEFT JOIN shares USING (id) GROUP BY city
)
SELECT city, nights_by_rate,
       3 / 0.7 * (
           SELECT count(DISTINCT id) FROM bookings
           WHERE bookings.city IS NOT DISTINCT FROM cities.city
             AND day BETWEEN '2015-12-01' AND '2016-11-30'
       ) AS nights_by_reviews,
       nights_by_calendar
FROM cities
