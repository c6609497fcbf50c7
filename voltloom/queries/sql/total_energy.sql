-- uses: decimal_bills
SELECT sum(kwh)::DOUBLE AS total_kwh_consumed FROM decimal_bills
