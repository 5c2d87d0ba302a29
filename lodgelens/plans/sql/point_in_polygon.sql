SELECT id, city, feature_no, polygon_no FROM holding WHERE update_id IS NULL
