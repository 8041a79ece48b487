SELECT road_id, CAST(year - 1 AS VARCHAR) || ' - ' || CAST(year AS VARCHAR) AS index_period, CASE WHEN coalesce(sum(base_volume), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(calculation_volume), 0) AS DOUBLE) / coalesce(sum(base_volume), 0) - 1.0) END AS summer
FROM summer_index GROUP BY road_id, year
