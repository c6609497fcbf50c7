-- uses: outages_by_time
FROM outages_by_time
