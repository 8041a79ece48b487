SELECT road_name, trp_id, label, month_object, CAST(year AS VARCHAR) AS year, mdt,
       (SELECT min(month_object) FROM road_series) AS min_month, (SELECT max(month_object) FROM road_series) AS max_month
FROM road_series
