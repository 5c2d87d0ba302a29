SELECT neighbourhood, polygon_no,
       list_transform(rings, lambda ring: list_transform(ring, lambda vertex: vertex[1:2])) AS rings
FROM polygons WHERE neighbourhood IS NOT NULL
