SELECT r.road_id, CAST(pi.year - 1 AS VARCHAR) || ' - ' || CAST(pi.year AS VARCHAR) AS index_period, pi.day_type,
       CASE WHEN coalesce(sum(pi.base_volume), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(pi.calculation_volume), 0) AS DOUBLE) / coalesce(sum(pi.base_volume), 0) - 1.0) END AS summer
FROM point_index pi JOIN on_roads r ON r.trp_id = pi.trp_id
WHERE pi.day_type IN ('WEEKDAY', 'WEEKEND') AND pi.period = 'month' AND pi.month IN (6, 7, 8)
  AND pi.year IN (2019, 2020, 2021, 2022)
GROUP BY r.road_id, pi.year, pi.day_type
