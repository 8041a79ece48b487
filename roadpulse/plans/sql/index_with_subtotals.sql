SELECT road_id, year, month,
       CAST(coalesce(sum(base_volume), 0) AS BIGINT) AS base_volume,
       CAST(coalesce(sum(calculation_volume), 0) AS BIGINT) AS calculation_volume,
       count(*) AS n_rows, CASE WHEN coalesce(sum(base_volume), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(calculation_volume), 0) AS DOUBLE) / coalesce(sum(base_volume), 0) - 1.0) END AS index_p
FROM summer_index GROUP BY GROUPING SETS ((road_id, year, month), (road_id, year), (year, month), (year))
