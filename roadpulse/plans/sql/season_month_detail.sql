, sjoin AS (
    SELECT s.road_name, s.trp_id, s.mdt FROM road_series s
    JOIN summer_index i ON i.trp_id = s.trp_id AND i.year = s.year AND i.month = s.month
    WHERE s.year = 2022 AND s.month IN (6, 7, 8) AND i.index_total_p IS NOT NULL
), per_point AS (
    SELECT road_name, trp_id, CASE WHEN count(mdt) = count(*) THEN avg(mdt) END AS mean_mdt, count(*) AS n_months
    FROM sjoin GROUP BY road_name, trp_id HAVING count(*) = 3
), winners AS (
    SELECT * FROM per_point p WHERE mean_mdt IS NOT NULL
      AND mean_mdt = (SELECT max(mean_mdt) FROM per_point q WHERE q.road_name = p.road_name)
), pop_rows AS (
    SELECT 'road' AS population, s.road_name AS area, s.trp_id, s.label, s.month, s.mdt,
           i.index_total_p AS p, i.base_volume, i.calculation_volume
    FROM road_series s JOIN winners w ON w.trp_id = s.trp_id AND w.road_name = s.road_name
    LEFT JOIN summer_index i ON i.trp_id = s.trp_id AND i.year = s.year AND i.month = s.month
    WHERE s.year = 2022 AND s.month IN (6, 7, 8)
    UNION ALL
    SELECT 'curated', s.nearby_name, s.trp_id, s.label, s.month, s.mdt, i."index", i.base_volume, i.calculation_volume
    FROM curated_series s
    LEFT JOIN curated_index i ON i.trp_id = s.trp_id AND i.year = s.year AND i.month = s.month
    WHERE s.year = 2022 AND s.month IN (6, 7, 8)
), detail AS (
    SELECT population, area, trp_id, label, CASE month WHEN 6 THEN 'jun' WHEN 7 THEN 'jul' WHEN 8 THEN 'aug' END AS months,
           mdt, round_even(p, 1) AS "index"
    FROM pop_rows
), summary AS (
    SELECT population, area, trp_id, label, 'jun-aug' AS months,
           round_even(CASE WHEN count(mdt) = count(*) THEN avg(mdt) END, 0) AS mdt,
           round_even(CASE WHEN coalesce(sum(base_volume), 0) <> 0 THEN 100.0 * (CAST(coalesce(sum(calculation_volume), 0) AS DOUBLE) / coalesce(sum(base_volume), 0) - 1.0) END, 1) AS "index"
    FROM pop_rows GROUP BY population, area, trp_id, label
)
SELECT * FROM detail
