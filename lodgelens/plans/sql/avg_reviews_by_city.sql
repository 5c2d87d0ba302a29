SELECT city, avg(rate) AS avg_reviews FROM homes GROUP BY ALL
