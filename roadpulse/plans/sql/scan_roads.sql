SELECT r.road_id, r.road_name, (SELECT max(l.road_length_m) FROM road_links l WHERE l.road_id = r.road_id) AS road_length_m
FROM roads r
