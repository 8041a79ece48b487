SELECT trp_id, CAST(isodow(hour_start) AS INTEGER) AS weekday, CAST(hour(hour_start) AS INTEGER) AS hour,
       count(*) AS n_hours, avg(volume) AS avg_volume
FROM point_hours GROUP BY ALL
