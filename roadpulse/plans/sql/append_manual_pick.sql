, cand AS (
    SELECT s.road_name, s.trp_id, s.label, s.mdt, i.index_total_p FROM road_series s
    JOIN summer_index i ON i.trp_id = s.trp_id AND i.year = s.year AND i.month = s.month
    WHERE s.year = 2022 AND s.month = 7 AND i.index_total_p IS NOT NULL AND s.mdt IS NOT NULL
), busy AS (
    SELECT road_name, trp_id, label, mdt, index_total_p FROM cand c
    WHERE mdt = (SELECT max(mdt) FROM cand d WHERE d.road_name = c.road_name)
)
SELECT road_name, trp_id, label, 2022 AS year, 7 AS month, mdt, index_total_p FROM busy
UNION ALL
SELECT road_name, trp_id, label, year, month, mdt, CAST(NULL AS DOUBLE) FROM road_series
WHERE year = 2020 AND month = 7 AND trp_id = (SELECT min(trp_id) FROM on_roads)
