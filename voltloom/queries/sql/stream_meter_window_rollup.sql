-- uses: meter_window_rollup
FROM meter_window_rollup
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM conform_meters)
