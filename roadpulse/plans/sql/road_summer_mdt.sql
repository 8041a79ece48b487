SELECT p.road_id, any_value(r.road_name) AS road_name, p.year, count(p.mdt) AS n_points, avg(p.mdt) AS mean_mdt, any_value(s.summer) AS summer_index
FROM (SELECT o.road_id, d.year, d.trp_id, CASE WHEN count(d.mdt) = 3 THEN avg(d.mdt) END AS mdt
      FROM (SELECT trp_id, year, CASE WHEN month IN (6, 7, 8) THEN mdt END AS mdt FROM road_dense) d JOIN on_roads o USING (trp_id)
      WHERE d.year IS NOT NULL GROUP BY ALL) p
LEFT JOIN roads r ON r.road_id = p.road_id LEFT JOIN road_season s ON s.road_id = p.road_id AND s.year = p.year
GROUP BY p.road_id, p.year
