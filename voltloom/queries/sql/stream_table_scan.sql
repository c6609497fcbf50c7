-- uses: conform_grid_events
SELECT * FROM conform_grid_events
