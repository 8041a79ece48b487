, g AS (SELECT DISTINCT * FROM monthly_traffic WHERE coverage > 50)
SELECT a.trp_id, a.year, a.month, a.mdt, b.mdt AS prev_mdt,
       CASE WHEN b.mdt <> 0 THEN 100.0 * (a.mdt / b.mdt - 1.0) END AS change_pct
FROM g a LEFT JOIN g b ON b.trp_id = a.trp_id AND b.month = a.month AND b.year = a.year - 1
