SELECT * FROM grid_events
