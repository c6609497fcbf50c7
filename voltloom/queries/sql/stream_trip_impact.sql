-- uses: distinct_trips, conform_meters
SELECT DISTINCT transformer_id, trip_time, meter_id, event_time AS reading_time
FROM distinct_trips
JOIN conform_meters USING (transformer_id)
WHERE voltage_v = 0
    AND event_time BETWEEN trip_time - INTERVAL 20 SECOND AND trip_time + INTERVAL 90 SECOND
