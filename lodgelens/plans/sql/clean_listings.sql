SELECT id, h.host_id, nullif(h.name, '') AS name, nullif(h.city, '') AS city,
       nullif(h.room_type, '') AS room_type, h.price, rate AS reviews_per_month, lat AS latitude,
       lon AS longitude, yearly_nights AS nights_per_year,
       CASE WHEN h.amenities <> '' THEN items END AS amenities, tokens,
       len(list_filter(
           [l.price, l.reviews_per_month, l.latitude, l.longitude], lambda text: text <> ''
       ))::INT
           - list_count([h.price, rate, lat, lon])::INT AS n_unreadable
FROM homes h JOIN listings l USING (id)
