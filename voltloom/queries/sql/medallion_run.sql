-- uses: area_demand, transformer_health, billing_by_area, outage_log
FROM (VALUES
    ('bronze', 'bronze_meters', (SELECT count(*) FROM meter_readings), 0),
    ('bronze', 'bronze_transformers', (SELECT count(*) FROM transformer_snapshots), 0),
    ('bronze', 'bronze_grid_events', (SELECT count(*) FROM grid_events), 0),
    ('silver', 'fact_meters', (SELECT count(*) FROM conform_meters),
        (SELECT count(*) FROM meter_readings) - (SELECT count(*) FROM conform_meters)),
    ('silver', 'fact_transformers', (SELECT count(*) FROM conform_transformers),
        (SELECT count(*) FROM transformer_snapshots) - (SELECT count(*) FROM conform_transformers)),
    ('silver', 'fact_grid_events', (SELECT count(*) FROM conform_grid_events),
        (SELECT count(*) FROM grid_events) - (SELECT count(*) FROM conform_grid_events)),
    ('silver', 'dim_locations', (SELECT count(*) FROM transformer_locations), 0),
    ('silver', 'dim_tariffs', (SELECT count(*) FROM dim_tariffs), 0),
    ('gold', 'area_demand', (SELECT count(*) FROM area_demand), 0),
    ('gold', 'transformer_health', (SELECT count(*) FROM transformer_health), 0),
    ('gold', 'billing_summary', (SELECT count(*) FROM billing_summary), 0),
    ('gold', 'billing_by_area', (SELECT count(*) FROM billing_by_area), 0),
    ('gold', 'outage_log', (SELECT count(*) FROM outage_log), 0)
) AS counts(layer, table_name, row_count, rejected_count)
