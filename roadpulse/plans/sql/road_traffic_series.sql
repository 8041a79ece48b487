SELECT * FROM road_series
