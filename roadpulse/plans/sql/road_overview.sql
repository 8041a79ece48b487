, firsts_r AS (
    SELECT road_id, coalesce(road_category_and_number, 'NA') AS v, min(source_order) AS o FROM on_roads GROUP BY ALL
), firsts_c AS (
    SELECT road_id, coalesce(county_name, 'NA') AS v, min(source_order) AS o FROM on_roads GROUP BY ALL
), stats AS (
    SELECT r.road_id, r.n_trps, lr.roads, lc.counties FROM
      (SELECT road_id, count(*) AS n_trps FROM on_roads GROUP BY road_id) r
      JOIN (SELECT road_id, string_agg(v, ', ' ORDER BY o) AS roads FROM firsts_r GROUP BY road_id) lr ON lr.road_id = r.road_id
      JOIN (SELECT road_id, string_agg(v, ', ' ORDER BY o) AS counties FROM firsts_c GROUP BY road_id) lc ON lc.road_id = r.road_id
)
SELECT DISTINCT p.road_name AS "Turistveg", s.counties AS "Fylker", s.roads AS "Veger",
       p.road_length_m / 1000.0 AS lengde, s.n_trps
FROM on_roads_l p JOIN stats s ON s.road_id = p.road_id
