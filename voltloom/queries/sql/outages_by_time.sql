-- uses: breaker_sequence
SELECT event_id AS trip_event_id, if(NOT before_trip, next_id, NULL) AS reclose_event_id,
    transformer_id, event_time AS outage_start, if(NOT before_trip, next_time, NULL) AS outage_end,
    round(
        (epoch(date_trunc('second', outage_end)) - epoch(date_trunc('second', outage_start)))
        * 100 / 60
    ) / 100 AS duration_minutes,
    CASE before_trip WHEN true THEN 'reclose_lost' WHEN false THEN 'closed' ELSE 'open' END AS state
FROM breaker_sequence
WHERE is_trip
