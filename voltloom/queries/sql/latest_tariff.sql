-- uses: dim_tariffs
SELECT service_band, tariff_price_per_kwh,
    (SELECT count(*) FROM transformer_locations l WHERE l.service_band = t.service_band)
        AS transformer_count
FROM dim_tariffs t
WHERE effective_from IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY service_band ORDER BY effective_from DESC, tariff_price_per_kwh DESC NULLS LAST
) = 1
