SELECT trp_id, label, nearby_name FROM curated
