SELECT id, name, city, room_type, price, count(*) AS n_open
FROM homes JOIN calendar_days ON id = listing_id
WHERE date = '2016-12-29' AND available = 'f' GROUP BY ALL
