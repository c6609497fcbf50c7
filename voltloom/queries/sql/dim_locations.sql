SELECT * FROM transformer_locations
