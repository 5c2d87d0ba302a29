SELECT ['city_room', 'city', 'room', 'all'][grouping(city, room_type) + 1] AS level,
       city, room_type,
       count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts, avg(price) AS avg_price,
       median(price::DOUBLE) AS median_price, sum(yearly_nights * price) AS spend_per_year
FROM homes GROUP BY CUBE (city, room_type) HAVING count(*) > 0
