SELECT CAST(year - 1 AS VARCHAR) || ' - ' || CAST(year AS VARCHAR) AS index_period,
       CASE WHEN coalesce(sum(CASE WHEN month = 6 THEN base_volume END), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(CASE WHEN month = 6 THEN calculation_volume END), 0) AS DOUBLE) / coalesce(sum(CASE WHEN month = 6 THEN base_volume END), 0) - 1.0) END AS juni, CASE WHEN coalesce(sum(CASE WHEN month = 7 THEN base_volume END), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(CASE WHEN month = 7 THEN calculation_volume END), 0) AS DOUBLE) / coalesce(sum(CASE WHEN month = 7 THEN base_volume END), 0) - 1.0) END AS juli, CASE WHEN coalesce(sum(CASE WHEN month = 8 THEN base_volume END), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(CASE WHEN month = 8 THEN calculation_volume END), 0) AS DOUBLE) / coalesce(sum(CASE WHEN month = 8 THEN base_volume END), 0) - 1.0) END AS august,
       CASE WHEN coalesce(sum(base_volume), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(calculation_volume), 0) AS DOUBLE) / coalesce(sum(base_volume), 0) - 1.0) END AS summer
FROM summer_index GROUP BY year
