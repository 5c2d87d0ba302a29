SELECT * EXCLUDE (origin) FROM alternatives WHERE origin = 'recorded'
