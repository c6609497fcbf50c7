-- uses: conform_grid_events
SELECT DISTINCT transformer_id, event_time AS trip_time FROM conform_grid_events WHERE is_trip
