-- uses: conform_meters
SELECT meter_id, transformer_id, event_time, voltage_v, current_a, power_kw, power_factor,
    energy_kwh_interval, ingestion_time,
    count(*) OVER (PARTITION BY meter_id, event_time) AS copy_count
FROM conform_meters
QUALIFY row_number() OVER (
    PARTITION BY meter_id, event_time
    ORDER BY ingestion_time DESC, energy_kwh_interval DESC NULLS LAST, power_kw DESC NULLS LAST,
        voltage_v DESC NULLS LAST, current_a DESC NULLS LAST, power_factor DESC NULLS LAST,
        transformer_id DESC
) = 1
