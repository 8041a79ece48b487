SELECT * FROM point_time_span
