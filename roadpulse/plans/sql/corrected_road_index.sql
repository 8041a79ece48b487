SELECT s.road_id, s.year, any_value(r.road_name) AS road_name, any_value(p.summer) AS published_change,
       CASE WHEN sum(base_volume) FILTER (reason IS NULL) <> 0
            THEN 100.0 * (sum(calculation_volume) FILTER (reason IS NULL) / CAST(sum(base_volume) FILTER (reason IS NULL) AS DOUBLE) - 1) END AS corrected_change,
       count(*) FILTER (reason = 'double') AS double_rows, count(*) FILTER (reason = 'incomparable') AS incomparable_rows
FROM (SELECT *, CASE WHEN trp_id IN (SELECT twin_trp_id FROM double_sites) THEN 'double'
                     WHEN base_volume IS NULL OR base_volume = 0 OR calculation_volume IS NULL THEN 'incomparable' END AS reason
      FROM summer_index) s
JOIN road_season p ON p.road_id = s.road_id AND p.year = s.year LEFT JOIN roads r ON r.road_id = s.road_id
GROUP BY s.road_id, s.year
