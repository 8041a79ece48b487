SELECT trp_id, CAST(year(hour_start) AS INTEGER) AS year, CAST(month(hour_start) AS INTEGER) AS month,
       CAST(sum(first) AS BIGINT) AS first_volume, CAST(sum(final) AS BIGINT) AS final_volume, count(*) FILTER (late) AS late_hours,
       CASE WHEN sum(first) <> 0 THEN 100.0 * (CAST(sum(final) AS DOUBLE) / sum(first) - 1) END AS change_pct
FROM (
    SELECT trp_id, hour_start, 0 AS first, volume AS final, (sensor_id, hour_start) NOT IN (SELECT (sensor_id, hour_start) FROM in_time) AS late
    FROM valid_current
    UNION ALL SELECT trp_id, hour_start, volume, 0, false FROM in_time
) GROUP BY ALL
