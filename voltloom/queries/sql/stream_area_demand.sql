-- uses: area_demand
FROM area_demand
