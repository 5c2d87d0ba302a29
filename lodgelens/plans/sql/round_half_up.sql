SELECT id, floor(yearly_nights * price + 0.5)::BIGINT AS takings_per_year FROM homes
