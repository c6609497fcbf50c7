-- uses: pair_outages
SELECT trip_event_id, reclose_event_id, transformer_id, area_name, service_band, outage_start,
    outage_end, duration_minutes, latitude, longitude
FROM pair_outages
LEFT JOIN transformer_locations USING (transformer_id)
