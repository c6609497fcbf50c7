SELECT *, concat_ws(
    ',',
    if(meter_id IS NULL OR transformer_id IS NULL OR event_time IS NULL, 'missing_key', NULL),
    if(voltage_v + current_a + power_kw + energy_kwh_interval IS NULL, 'missing_measure', NULL),
    if(voltage_v < 0 OR voltage_v > 300, 'voltage_range', NULL),
    if(current_a < 0 OR power_kw < 0 OR energy_kwh_interval < 0, 'negative_flow', NULL),
    if(power_factor < 0 OR power_factor > 1, 'power_factor_range', NULL),
    if(event_time > ingestion_time, 'future_time', NULL)
) AS reasons
FROM meter_readings
WHERE reasons <> ''
