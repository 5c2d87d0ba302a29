SELECT CASE WHEN available IN ('t', 'f') THEN day END AS date, count(*) AS n_rows,
       count(DISTINCT listing_id) AS n_listings, count(*) FILTER (available = 't') AS n_booked
FROM dated_calendar GROUP BY 1
