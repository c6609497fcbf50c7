-- uses: conform_meters
FROM conform_meters
