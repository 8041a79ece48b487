SELECT road_name AS "Turistveg", label AS "Veg_og_punkt", year AS "Ar",
       CASE month WHEN 6 THEN 'jun' WHEN 7 THEN 'jul' WHEN 8 THEN 'aug' END AS "Maned", mdt AS "MDT"
FROM road_series WHERE year IN (2021, 2022) AND month IN (6, 7, 8)
