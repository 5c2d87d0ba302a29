SELECT b.update_id, id,
       2 * 6372.8 * asin(sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
       )) AS moved_km
FROM homes a JOIN updates b USING (id) WHERE NOT b.removed
