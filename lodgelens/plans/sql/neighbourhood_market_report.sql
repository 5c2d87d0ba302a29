SELECT city, neighbourhood, count(*) AS n_listings, floor(avg(price) + 0.5)::BIGINT AS avg_price,
       avg(rate) AS avg_reviews_per_month,
       floor(floor(240 * sum(exact_rate) + 7) / 14)::BIGINT AS nights_per_year,
       sum(yearly_nights * price) AS spend_per_year
FROM homes JOIN assigned USING (id) GROUP BY ALL
