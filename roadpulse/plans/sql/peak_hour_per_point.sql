, ranked AS (
    SELECT trp_id, CAST(year(hour_start) AS INTEGER) AS year, hour_start, volume,
           rank() OVER (PARTITION BY trp_id, year(hour_start) ORDER BY volume DESC) AS rk
    FROM point_hours
)
SELECT trp_id, year, hour_start, volume FROM ranked WHERE rk = 1
