-- uses: transformer_health
FROM transformer_health
