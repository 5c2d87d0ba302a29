SELECT city, sum(yearly_nights * price) AS spend FROM homes GROUP BY ALL
