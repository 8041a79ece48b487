SELECT r.road_id, r.road_name,
       (SELECT count(DISTINCT l.link_id) FROM road_links l WHERE l.road_id = r.road_id) AS n_links
FROM roads r WHERE r.road_id NOT IN (SELECT road_id FROM on_roads)
