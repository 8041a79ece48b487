, flagged AS (
    SELECT source_order, trp_id, 'repeat' AS reason FROM points p
      WHERE EXISTS (SELECT 1 FROM points q WHERE q.trp_id = p.trp_id AND q.source_order < p.source_order)
    UNION ALL SELECT source_order, trp_id, 'no_link' FROM points WHERE road_network_link IS NULL
    UNION ALL SELECT source_order, trp_id, 'bad_road_reference' FROM points
      WHERE road_reference IS NULL OR NOT regexp_matches(road_reference, '^[ERF]V[0-9]+( |$)')
    UNION ALL SELECT source_order, trp_id, 'no_position' FROM points WHERE lat IS NULL OR lon IS NULL
    UNION ALL SELECT source_order, trp_id, 'no_name' FROM points WHERE name IS NULL OR regexp_matches(name, '^[\s\p{Z}]*$')
)
SELECT * FROM flagged
