SELECT city, feature_no, neighbourhood, geometry_type FROM features
