SELECT r.road_name, d.trp_id, r.name, r.road_category_and_number, d.year,
       max(CASE WHEN month = 1 THEN mdt END) AS januar, max(CASE WHEN month = 2 THEN mdt END) AS februar,
       max(CASE WHEN month = 3 THEN mdt END) AS mars, max(CASE WHEN month = 4 THEN mdt END) AS april,
       max(CASE WHEN month = 5 THEN mdt END) AS mai, max(CASE WHEN month = 6 THEN mdt END) AS juni,
       max(CASE WHEN month = 7 THEN mdt END) AS juli, max(CASE WHEN month = 8 THEN mdt END) AS august
FROM road_dense d JOIN on_roads r ON r.trp_id = d.trp_id WHERE d.year IS NOT NULL
GROUP BY r.road_name, d.trp_id, r.name, r.road_category_and_number, d.year
