-- uses: conform_meters
SELECT DISTINCT meter_id, transformer_id, event_time, voltage_v, current_a, power_kw, power_factor,
    energy_kwh_interval
FROM conform_meters
