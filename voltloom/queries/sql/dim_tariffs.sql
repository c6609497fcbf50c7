SELECT service_band, tariff_price_per_kwh,
    CASE WHEN regexp_full_match(effective_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND effective_from NOT LIKE '0000%' THEN try_cast(effective_from AS DATE)
    END AS effective_from,
    notes
FROM tariffs
