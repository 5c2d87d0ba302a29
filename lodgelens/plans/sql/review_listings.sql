SELECT reviewer_id, reviewer_name, price, city FROM bookings
