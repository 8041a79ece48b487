SELECT * FROM monthly_traffic
WHERE year IN (2018, 2019, 2020, 2021, 2022) AND trp_id IN (SELECT trp_id FROM on_roads)
