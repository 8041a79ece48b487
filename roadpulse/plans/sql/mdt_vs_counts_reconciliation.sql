, pub AS (SELECT DISTINCT * FROM monthly_traffic)
SELECT coalesce(p.trp_id, c.trp_id) AS trp_id, coalesce(p.year, c.year) AS year, coalesce(p.month, c.month) AS month,
       p.mdt AS published_mdt, p.coverage AS published_coverage, c.mdt AS counted_mdt, c.coverage AS counted_coverage,
       CASE WHEN p.mdt <> 0 THEN 100.0 * (c.mdt - p.mdt) / p.mdt END AS diff_pct
FROM pub p FULL OUTER JOIN counted_monthly c ON c.trp_id = p.trp_id AND c.year = p.year AND c.month = p.month
