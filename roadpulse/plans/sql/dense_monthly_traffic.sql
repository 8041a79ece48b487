SELECT trp_id, year, month, mdt FROM road_dense
