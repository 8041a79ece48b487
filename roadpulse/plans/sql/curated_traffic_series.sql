SELECT trp_id, label, nearby_name, year, month, month_object, mdt FROM curated_series
