SELECT p.trp_id, p.year, p.month, p.index_total_p AS published_p, c.index_total_p AS counted_p,
       c.index_total_p - p.index_total_p AS diff
FROM point_index p JOIN counted_index c ON c.trp_id = p.trp_id AND c.year = p.year AND c.month = p.month
WHERE p.day_type = 'ALL' AND p.period = 'month'
