SELECT s.road_id, s.year, s.trp_id, any_value(r.label) AS label,
       CAST(coalesce(sum(s.base_volume), 0) AS BIGINT) AS base_volume,
       CAST(coalesce(sum(s.calculation_volume), 0) AS BIGINT) AS calculation_volume,
       CASE WHEN any_value(t.base) <> 0
            THEN 100.0 * (coalesce(sum(s.calculation_volume), 0) - coalesce(sum(s.base_volume), 0)) / any_value(t.base) END AS contribution,
       count(*) FILTER ((s.base_volume IS NULL) <> (s.calculation_volume IS NULL)) AS one_sided_months
FROM summer_index s JOIN on_roads_l r USING (trp_id)
JOIN (SELECT road_id, year, coalesce(sum(base_volume), 0) AS base FROM summer_index GROUP BY ALL) t ON t.road_id = s.road_id AND t.year = s.year
GROUP BY s.road_id, s.year, s.trp_id
