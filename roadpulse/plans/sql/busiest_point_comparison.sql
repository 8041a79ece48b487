, cand AS (
    SELECT s.road_name, s.trp_id, s.label, s.mdt, i.index_total_p FROM road_series s
    JOIN summer_index i ON i.trp_id = s.trp_id AND i.year = s.year AND i.month = s.month
    WHERE s.year = 2022 AND s.month = 7 AND i.index_total_p IS NOT NULL AND s.mdt IS NOT NULL
), busy AS (
    SELECT road_name, trp_id, label, mdt, index_total_p FROM cand c
    WHERE mdt = (SELECT max(mdt) FROM cand d WHERE d.road_name = c.road_name)
)
SELECT b.road_name, b.trp_id, b.label,
       (SELECT mdt FROM road_series s WHERE s.trp_id = b.trp_id AND s.year = 2021 AND s.month = 7) AS mdt_2021,
       (SELECT index_total_p FROM summer_index i WHERE i.trp_id = b.trp_id AND i.year = 2021 AND i.month = 7) AS index_2021,
       (SELECT mdt FROM road_series s WHERE s.trp_id = b.trp_id AND s.year = 2022 AND s.month = 7) AS mdt_2022,
       (SELECT index_total_p FROM summer_index i WHERE i.trp_id = b.trp_id AND i.year = 2022 AND i.month = 7) AS index_2022
FROM busy b
