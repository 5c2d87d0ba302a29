WITH daily AS (
    SELECT city, day AS date, count(*) AS n_listings, count(*) FILTER (booked) AS n_booked,
           avg(booked::INT) AS occupancy, coalesce(sum(price) FILTER (booked), 0)::BIGINT AS revenue
    FROM listing_days GROUP BY ALL
)
SELECT *, sum(n_booked) OVER week / sum(n_listings) OVER week AS occupancy_7d
FROM daily WINDOW week AS (PARTITION BY city ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
