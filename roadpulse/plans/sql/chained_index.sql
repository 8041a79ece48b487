SELECT trp_id, round_even(100.0 * (product(1.0 + index_total_p / 100.0) - 1.0), 1) AS "index"
FROM point_index
WHERE year IN (2021, 2022) AND month = 7 AND day_type = 'ALL' AND period = 'month' AND index_total_p IS NOT NULL
GROUP BY trp_id HAVING count(DISTINCT year) = 2
