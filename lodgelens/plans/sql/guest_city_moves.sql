WITH stays AS (
    SELECT DISTINCT id, listing_id, reviewer_id, day, city FROM bookings
    WHERE day IS NOT NULL AND city IS NOT NULL
),
moves AS (
    SELECT reviewer_id, lag(city) OVER trip AS from_city, city AS to_city,
           day - lag(day) OVER trip AS gap
    FROM stays WINDOW trip AS (PARTITION BY reviewer_id ORDER BY day, id, listing_id)
)
SELECT from_city, to_city, count(*) AS n_moves, count(DISTINCT reviewer_id) AS n_guests,
       avg(gap) AS avg_gap_days
FROM moves WHERE from_city IS NOT NULL GROUP BY ALL
