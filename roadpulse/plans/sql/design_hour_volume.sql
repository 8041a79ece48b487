, ranked AS (
    SELECT trp_id, CAST(year(hour_start) AS INTEGER) AS year, volume,
           row_number() OVER (PARTITION BY trp_id, year(hour_start) ORDER BY volume DESC) AS rn,
           count(*) OVER (PARTITION BY trp_id, year(hour_start)) AS n_hours
    FROM point_hours
)
SELECT trp_id, year, n_hours, volume AS volume_30th FROM ranked WHERE rn = 30 AND n_hours >= 30
