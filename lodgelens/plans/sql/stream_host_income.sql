SELECT host_id, date_trunc('month', day)::DATE AS month, count(*) AS nights,
       sum(price)::BIGINT AS income
FROM dated_calendar JOIN homes ON id = listing_id
WHERE available = 't' AND day IS NOT NULL AND price IS NOT NULL GROUP BY ALL
