SELECT id, yearly_nights AS nights_per_year FROM homes
