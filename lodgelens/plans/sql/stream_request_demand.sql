SELECT city, to_timestamp((floor(epoch(requested_at) / 21600) - back) * 21600) AS window_start,
       count(*) AS n_requests, avg(price_pct) AS avg_price_pct
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM requests) JOIN listings ON id = listing_id
GROUP BY ALL
