SELECT year, month, count(DISTINCT trp_id) AS n_points,
       CAST(coalesce(sum(base_volume), 0) AS BIGINT) AS base_volume,
       CAST(coalesce(sum(calculation_volume), 0) AS BIGINT) AS calculation_volume, CASE WHEN coalesce(sum(base_volume), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(calculation_volume), 0) AS DOUBLE) / coalesce(sum(base_volume), 0) - 1.0) END AS index_p
FROM point_index
WHERE day_type = 'ALL' AND period = 'year_to_date' AND trp_id IN (SELECT trp_id FROM catalog)
GROUP BY year, month
