SELECT trp_id, label, nearby_name, month_object, CAST(year AS VARCHAR) AS year, mdt,
       (SELECT min(month_object) FROM curated_series) AS min_month,
       (SELECT max(month_object) FROM curated_series) AS max_month
FROM curated_series
