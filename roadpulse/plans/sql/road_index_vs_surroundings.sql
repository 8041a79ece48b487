SELECT s.road_id, s.year, any_value(r.road_name) AS road_name, any_value(s.summer) AS road_change, count(DISTINCT i.trp_id) AS n_points,
       CASE WHEN coalesce(sum(i.base_volume), 0) <> 0
            THEN 100.0 * (coalesce(sum(i.calculation_volume), 0) / CAST(sum(i.base_volume) AS DOUBLE) - 1) END AS surrounding_change,
       any_value(s.summer) - CASE WHEN coalesce(sum(i.base_volume), 0) <> 0
            THEN 100.0 * (coalesce(sum(i.calculation_volume), 0) / CAST(sum(i.base_volume) AS DOUBLE) - 1) END AS difference
FROM road_season s LEFT JOIN roads r ON r.road_id = s.road_id
LEFT JOIN (SELECT DISTINCT o.road_id, c.trp_id FROM on_roads o JOIN catalog c ON c.county_geono = o.county_geono
           WHERE c.trp_id NOT IN (SELECT trp_id FROM on_roads)) n ON n.road_id = s.road_id
LEFT JOIN point_index i ON i.trp_id = n.trp_id AND i.year = s.year AND i.month IN (6, 7, 8) AND i.day_type = 'ALL' AND i.period = 'month'
GROUP BY s.road_id, s.year
