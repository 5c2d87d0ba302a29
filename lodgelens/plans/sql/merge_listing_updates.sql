SELECT id, host_id, name, city, room_type, price, scraped_at FROM current_homes
