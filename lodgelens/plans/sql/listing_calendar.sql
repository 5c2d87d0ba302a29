SELECT listing_id, date, city, price
FROM homes JOIN calendar_days ON id = listing_id WHERE available = 't'
