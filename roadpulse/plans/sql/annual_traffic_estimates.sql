, g AS (SELECT DISTINCT * FROM monthly_traffic WHERE coverage > 50 AND mdt IS NOT NULL),
full_years AS (
    SELECT trp_id, year, sum(mdt * day(last_day(make_date(year, month, 1)))) / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS aadt
    FROM g GROUP BY trp_id, year HAVING count(DISTINCT month) = 12
),
grouped AS (
    SELECT g.*, f.aadt, g.trp_id IN (SELECT trp_id FROM on_roads) AS tourist FROM g LEFT JOIN full_years f USING (trp_id, year)
),
factors AS (SELECT tourist, month, avg(mdt / aadt) AS factor FROM grouped WHERE aadt > 0 GROUP BY ALL)
SELECT trp_id, year, count(*) AS n_months,
       CASE WHEN any_value(aadt) IS NULL THEN sum(mdt) / nullif(sum(factor), 0) ELSE any_value(aadt) END AS aadt,
       any_value(aadt) IS NULL AS estimated
FROM grouped LEFT JOIN factors USING (tourist, month) GROUP BY trp_id, year
