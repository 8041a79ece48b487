-- Shared common table expressions of the reference queries.
first_points AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trp_id ORDER BY source_order) AS rn FROM points
    ) WHERE rn = 1
),
catalog AS (
    SELECT p.trp_id,
           CASE WHEN p.name IS NULL THEN NULL ELSE array_to_string(list_transform(
               range(1, length(p.name) + 1),
               lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(p.name, i - 1, 1), '^[\p{L}\p{N}]$')
                              THEN upper(substring(p.name, i, 1)) ELSE lower(substring(p.name, i, 1)) END), '')
           END AS name,
           CASE WHEN regexp_matches(p.road_reference, '^[ERF]V[0-9]+( |$)')
                THEN CASE WHEN substring(p.road_reference, 1, 1) = 'E' THEN 'E'
                          ELSE substring(p.road_reference, 1, 1) || 'v' END
                     || regexp_extract(p.road_reference, '^[ERF]V([0-9]+)', 1)
           END AS road_category_and_number,
           p.county_geono, p.county_name, p.municipality_name, p.lat, p.lon, p.road_network_position,
           p.road_network_link, p.road_link_position, s.first_data_with_quality_metrics, p.source_order
    FROM first_points p LEFT JOIN point_time_span s ON s.trp_id = p.trp_id
),
link_owner AS (
    SELECT link_id, road_id, road_name, road_length_m FROM (
        SELECT *, row_number() OVER (PARTITION BY link_id ORDER BY source_order) AS rn FROM road_links
    ) WHERE rn = 1
),
on_roads AS (
    SELECT c.trp_id,
           replace(replace(replace(replace(c.name, 'E10 ', ''), ' (Fv27)', ''), ' (Fv51)', ''), 'Fv82 ', '') AS name,
           c.road_category_and_number, c.county_geono, c.county_name, c.municipality_name, c.lat, c.lon,
           c.road_network_position, c.road_network_link, c.road_link_position,
           c.first_data_with_quality_metrics, c.source_order, o.road_id, o.road_name, o.road_length_m
    FROM catalog c JOIN link_owner o ON c.road_network_link = o.link_id
),
on_roads_l AS (
    SELECT *, coalesce(road_category_and_number, 'NA') || ' ' || coalesce(name, 'NA') AS label FROM on_roads
),
curated AS (
    SELECT cp.trp_id,
           coalesce(c.road_category_and_number, 'NA') || ' ' || coalesce(replace(c.name, ' E69', ''), 'NA') AS label,
           cp.nearby_name
    FROM curated_points cp JOIN catalog c ON c.trp_id = cp.trp_id
),
summer_index AS (
    SELECT pi.trp_id, pi.year, pi.month, pi.index_total, pi.index_total_p, pi.base_volume,
           pi.calculation_volume, r.road_id
    FROM point_index pi JOIN on_roads r ON r.trp_id = pi.trp_id
    WHERE pi.year IN (2019, 2020, 2021, 2022) AND pi.month IN (6, 7, 8)
      AND pi.day_type = 'ALL' AND pi.period = 'month'
),
curated_index AS (
    SELECT trp_id, year, month, index_total_p AS "index", base_volume, calculation_volume
    FROM point_index
    WHERE trp_id IN (SELECT trp_id FROM curated) AND year IN (2020, 2021, 2022) AND month IN (6, 7, 8)
      AND day_type = 'ALL' AND period = 'month'
),
road_gated AS (
    SELECT DISTINCT * FROM monthly_traffic
    WHERE trp_id IN (SELECT trp_id FROM on_roads) AND year IN (2018, 2019, 2020, 2021, 2022) AND coverage > 50
),
road_dense AS (
    SELECT i.trp_id, y.year, m.month, g.mdt
    FROM (SELECT trp_id FROM on_roads) i
    CROSS JOIN (SELECT DISTINCT year FROM road_gated) y
    CROSS JOIN (SELECT DISTINCT month FROM road_gated) m
    LEFT JOIN road_gated g ON g.trp_id = i.trp_id AND g.year = y.year AND g.month = m.month
    UNION ALL
    SELECT trp_id, NULL, NULL, NULL FROM on_roads WHERE NOT EXISTS (SELECT 1 FROM road_gated)
),
road_series AS (
    SELECT r.road_name, d.trp_id, r.label, d.year, d.month, make_date(2000, d.month, 1) AS month_object, d.mdt
    FROM road_dense d JOIN on_roads_l r ON r.trp_id = d.trp_id
),
curated_gated AS (
    SELECT DISTINCT * FROM monthly_traffic
    WHERE trp_id IN (SELECT trp_id FROM curated) AND year IN (2020, 2021, 2022) AND coverage > 50
),
curated_dense AS (
    SELECT i.trp_id, y.year, m.month, g.mdt
    FROM (SELECT trp_id FROM curated) i
    CROSS JOIN (SELECT DISTINCT year FROM curated_gated) y
    CROSS JOIN (SELECT DISTINCT month FROM curated_gated) m
    LEFT JOIN curated_gated g ON g.trp_id = i.trp_id AND g.year = y.year AND g.month = m.month
    UNION ALL
    SELECT trp_id, NULL, NULL, NULL FROM curated WHERE NOT EXISTS (SELECT 1 FROM curated_gated)
),
curated_series AS (
    SELECT d.trp_id, c.label, c.nearby_name, d.year, d.month, make_date(2000, d.month, 1) AS month_object, d.mdt
    FROM curated_dense d JOIN curated c ON c.trp_id = d.trp_id
),
hourly_current AS (
    SELECT trp_id, sensor_id, lane, hour_start, volume, coverage, received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, hour_start ORDER BY received_at DESC) AS rn
        FROM hourly_counts
    ) WHERE rn = 1
),
valid_current AS (
    SELECT * FROM hourly_current WHERE volume IS NOT NULL AND volume >= 0 AND volume < 65535
),
point_hours AS (
    SELECT trp_id, hour_start, CAST(sum(volume) AS BIGINT) AS volume FROM valid_current GROUP BY trp_id, hour_start
),
daily AS (
    SELECT trp_id, CAST(hour_start AS DATE) AS date, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_hours
    FROM point_hours GROUP BY trp_id, CAST(hour_start AS DATE)
),
counted_monthly AS (
    SELECT trp_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CAST(sum(volume) AS DOUBLE) / count(*) AS mdt,
           100.0 * count(*) / day(last_day(min(date))) AS coverage
    FROM daily GROUP BY trp_id, year(date), month(date)
),
counted_volume AS (
    SELECT trp_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CAST(sum(volume) AS BIGINT) AS calculation_volume
    FROM daily GROUP BY trp_id, year(date), month(date)
),
counted_index AS (
    SELECT c.trp_id, c.year, c.month, 'ALL' AS day_type, 'month' AS period,
           CASE WHEN b.calculation_volume <> 0 THEN 100.0 * c.calculation_volume / b.calculation_volume END AS index_total,
           CASE WHEN b.calculation_volume <> 0 THEN 100.0 * c.calculation_volume / b.calculation_volume - 100.0 END AS index_total_p,
           b.calculation_volume AS base_volume, c.calculation_volume
    FROM counted_volume c
    LEFT JOIN counted_volume b ON b.trp_id = c.trp_id AND b.month = c.month AND b.year = c.year - 1
),
road_season AS (
    SELECT road_id, year, CASE WHEN coalesce(sum(base_volume), 0) <> 0
           THEN 100.0 * (CAST(coalesce(sum(calculation_volume), 0) AS DOUBLE) / sum(base_volume) - 1.0) END AS summer
    FROM summer_index GROUP BY road_id, year
),
double_sites AS (
    SELECT a.trp_id, b.trp_id AS twin_trp_id, a.road_network_link, count(*) AS n_months
    FROM (SELECT DISTINCT m.*, c.road_network_link FROM monthly_traffic m JOIN catalog c USING (trp_id) WHERE mdt IS NOT NULL) a
    JOIN (SELECT DISTINCT m.*, c.road_network_link FROM monthly_traffic m JOIN catalog c USING (trp_id) WHERE mdt IS NOT NULL) b
      ON a.road_network_link = b.road_network_link AND a.year = b.year AND a.month = b.month AND a.trp_id < b.trp_id
    GROUP BY ALL HAVING count(*) >= 12 AND bool_and(a.mdt = b.mdt)
),
in_time AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, hour_start ORDER BY received_at DESC) AS rn FROM hourly_counts
        WHERE received_at < date_trunc('month', hour_start) + INTERVAL 1 MONTH + INTERVAL 7 DAY
    ) WHERE rn = 1 AND volume IS NOT NULL AND volume >= 0 AND volume < 65535
),
