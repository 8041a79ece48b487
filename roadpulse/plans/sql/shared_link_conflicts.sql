SELECT l.link_id, count(DISTINCT l.road_id) AS n_roads, arg_min(l.road_id, l.source_order) AS chosen_road_id,
       (SELECT count(*) FROM catalog c WHERE c.road_network_link = l.link_id) AS n_points
FROM road_links l GROUP BY l.link_id HAVING count(DISTINCT l.road_id) >= 2
