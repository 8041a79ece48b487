SELECT c.trp_id, c.label, c.nearby_name,
       (SELECT mdt FROM curated_series s WHERE s.trp_id = c.trp_id AND s.year = 2021 AND s.month = 7) AS mdt_2021,
       (SELECT "index" FROM curated_index i WHERE i.trp_id = c.trp_id AND i.year = 2021 AND i.month = 7) AS index_2021,
       (SELECT mdt FROM curated_series s WHERE s.trp_id = c.trp_id AND s.year = 2022 AND s.month = 7) AS mdt_2022,
       (SELECT "index" FROM curated_index i WHERE i.trp_id = c.trp_id AND i.year = 2022 AND i.month = 7) AS index_2022
FROM curated c
