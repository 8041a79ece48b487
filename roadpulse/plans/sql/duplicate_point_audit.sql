, kept AS (SELECT trp_id, name, road_network_link FROM first_points)
SELECT p.trp_id, count(*) AS n_rows, min(p.source_order) AS kept_source_order,
       bool_or(p.name IS DISTINCT FROM k.name) AS name_differs,
       bool_or(p.road_network_link IS DISTINCT FROM k.road_network_link) AS link_differs
FROM points p JOIN kept k ON k.trp_id = p.trp_id
GROUP BY p.trp_id HAVING count(*) > 1
