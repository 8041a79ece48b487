, cand AS (
    SELECT DISTINCT m.trp_id, c.name, c.county_name, m.mdt FROM monthly_traffic m JOIN catalog c ON c.trp_id = m.trp_id
    WHERE m.year = 2022 AND m.month = 7 AND m.coverage > 50 AND m.mdt IS NOT NULL
), ranked AS (SELECT *, CAST(rank() OVER (ORDER BY mdt DESC) AS INTEGER) AS rank FROM cand)
SELECT trp_id, name, county_name, mdt, rank FROM ranked WHERE rank <= 10
