, keyed AS (
    SELECT pi.*, count(*) OVER (PARTITION BY trp_id, year, month, day_type, period) AS n_key,
           trp_id IN (SELECT trp_id FROM points) AS known
    FROM point_index pi
), flagged AS (
    SELECT trp_id, year, month, day_type, period, 'repeat' AS reason FROM keyed WHERE n_key > 1
    UNION ALL SELECT trp_id, year, month, day_type, period, 'unknown_point' FROM keyed WHERE NOT known
    UNION ALL SELECT trp_id, year, month, day_type, period, 'zero_base' FROM keyed WHERE base_volume = 0
    UNION ALL SELECT trp_id, year, month, day_type, period, 'missing_volume' FROM keyed
      WHERE base_volume IS NULL OR calculation_volume IS NULL
    UNION ALL SELECT trp_id, year, month, day_type, period, 'inconsistent' FROM keyed
      WHERE base_volume IS NOT NULL AND calculation_volume IS NOT NULL AND base_volume > 0
        AND abs(index_total_p - 100.0 * (CAST(calculation_volume AS DOUBLE) / base_volume - 1.0)) > 0.01
    UNION ALL SELECT trp_id, year, month, day_type, period, 'unknown_category' FROM keyed
      WHERE day_type NOT IN ('ALL', 'WEEKDAY', 'WEEKEND') OR period NOT IN ('month', 'year_to_date')
)
SELECT trp_id, year, month, day_type, period, reason, count(*) AS n_rows FROM flagged GROUP BY ALL
