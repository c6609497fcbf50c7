SELECT meter_id, transformer_id, voltage_v, current_a, power_kw, power_factor,
    energy_kwh_interval, event_time, ingestion_time
FROM meter_readings
WHERE meter_id IS NOT NULL AND transformer_id IS NOT NULL AND event_time IS NOT NULL
