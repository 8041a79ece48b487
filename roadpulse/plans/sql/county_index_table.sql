SELECT c.county_name, CAST(pi.year - 1 AS VARCHAR) || ' - ' || CAST(pi.year AS VARCHAR) AS index_period, count(DISTINCT pi.trp_id) AS n_points,
       CASE WHEN coalesce(sum(pi.base_volume), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(pi.calculation_volume), 0) AS DOUBLE) / coalesce(sum(pi.base_volume), 0) - 1.0) END AS summer
FROM point_index pi JOIN catalog c ON c.trp_id = pi.trp_id
WHERE pi.day_type = 'ALL' AND pi.period = 'month' AND pi.month IN (6, 7, 8)
GROUP BY c.county_name, pi.year
