-- uses: distinct_trips, status_transitions
WITH trips AS (
    SELECT transformer_id, trip_time, 'events' AS seen_in FROM distinct_trips
    UNION ALL
    SELECT asset_id, event_time, 'snapshots' FROM status_transitions
    WHERE event_type = 'breaker_trip'
)
SELECT a.*
FROM trips a
ANTI JOIN trips b ON a.transformer_id = b.transformer_id AND a.seen_in <> b.seen_in
    AND abs(epoch_us(a.trip_time) - epoch_us(b.trip_time)) <= 30000000
