SELECT c.id, c.room_type, c.price
FROM homes c JOIN (SELECT * FROM homes ORDER BY id LIMIT 1) anchor USING (room_type)
WHERE c.id <> anchor.id AND 100 * c.price < 110 * anchor.price
