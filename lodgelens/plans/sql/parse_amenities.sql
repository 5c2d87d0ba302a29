SELECT id, items AS amenities FROM homes
