, placed AS (
    SELECT c.trp_id, c.road_category_and_number, CAST(regexp_extract(p.road_reference, ' S([0-9]+)D', 1) AS BIGINT) AS section,
           CAST(regexp_extract(p.road_reference, 'D([0-9]+) m', 1) AS BIGINT) AS part,
           CAST(regexp_extract(p.road_reference, ' m([0-9]+)$', 1) AS BIGINT) AS metre
    FROM catalog c JOIN first_points p USING (trp_id)
    WHERE regexp_full_match(p.road_reference, '[ERF]V[0-9]+ S[0-9]+D[0-9]+ m[0-9]+') AND trp_id IN (SELECT trp_id FROM point_hours)
),
neighbours AS (
    SELECT road_category_and_number, trp_id,
           lead(trp_id) OVER (PARTITION BY road_category_and_number ORDER BY section, part, metre, trp_id) AS next_trp_id
    FROM placed
),
lags AS (
    SELECT n.trp_id, CAST(h AS INTEGER) AS lag_hours, corr(a.volume, b.volume) AS correlation, count(*) AS n_hours
    FROM neighbours n, range(-6, 7) r(h), point_hours a, point_hours b
    WHERE a.trp_id = n.trp_id AND b.trp_id = n.next_trp_id AND b.hour_start = a.hour_start + to_hours(h)
    GROUP BY ALL HAVING count(*) >= 168 AND min(a.volume) < max(a.volume) AND min(b.volume) < max(b.volume)
),
best AS (SELECT *, row_number() OVER (PARTITION BY trp_id ORDER BY round(correlation, 12) DESC, abs(lag_hours), lag_hours) AS place FROM lags)
SELECT n.*, b.lag_hours, b.correlation, b.n_hours
FROM neighbours n LEFT JOIN best b ON b.trp_id = n.trp_id AND b.place = 1 WHERE n.next_trp_id IS NOT NULL
