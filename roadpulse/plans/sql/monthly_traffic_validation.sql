, keyed AS (
    SELECT m.*, count(*) OVER (PARTITION BY trp_id, year, month) AS n_key, trp_id IN (SELECT trp_id FROM points) AS known
    FROM monthly_traffic m
), flagged AS (
    SELECT trp_id, year, month, 'repeat' AS reason FROM keyed WHERE n_key > 1
    UNION ALL SELECT trp_id, year, month, 'unknown_point' FROM keyed WHERE NOT known
    UNION ALL SELECT trp_id, year, month, 'low_coverage' FROM keyed WHERE coverage IS NULL OR coverage <= 50
    UNION ALL SELECT trp_id, year, month, 'no_mdt' FROM keyed WHERE mdt IS NULL
    UNION ALL SELECT trp_id, year, month, 'out_of_range' FROM keyed
      WHERE month NOT BETWEEN 1 AND 12 OR mdt < 0 OR coverage NOT BETWEEN 0 AND 100
)
SELECT trp_id, year, month, reason, count(*) AS n_rows FROM flagged GROUP BY ALL
