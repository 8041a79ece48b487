SELECT DISTINCT trp_id, year, month, mdt, coverage FROM monthly_traffic
