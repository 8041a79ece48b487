SELECT trp_id, CAST(year(hour_start) AS INTEGER) AS year, CAST(month(hour_start) AS INTEGER) AS month,
       count(*) AS observed_hours, CAST(day(last_day(min(hour_start))) * 24 AS INTEGER) AS hours_in_month,
       100.0 * count(*) / (day(last_day(min(hour_start))) * 24) AS coverage_pct
FROM point_hours GROUP BY trp_id, year(hour_start), month(hour_start)
