SELECT trp_id, name, road_category_and_number, county_geono, county_name, municipality_name, lat, lon,
       road_network_position, road_network_link, road_link_position, first_data_with_quality_metrics
FROM catalog
