, g AS (SELECT DISTINCT * FROM monthly_traffic WHERE coverage > 50 AND mdt IS NOT NULL)
SELECT trp_id, year, sum(mdt * day(last_day(make_date(year, month, 1)))) / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS aadt
FROM g GROUP BY trp_id, year HAVING count(DISTINCT month) = 12
