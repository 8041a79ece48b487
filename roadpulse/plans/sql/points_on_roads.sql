SELECT trp_id, name, road_category_and_number, county_name, road_network_link, road_id, road_name,
       road_length_m, label
FROM on_roads_l
