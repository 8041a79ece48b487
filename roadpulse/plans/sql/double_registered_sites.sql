SELECT d.trp_id, d.twin_trp_id, d.road_network_link, d.n_months, o.road_id
FROM double_sites d LEFT JOIN link_owner o ON o.link_id = d.road_network_link
