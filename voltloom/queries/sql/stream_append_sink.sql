-- uses: conform_transformers
FROM conform_transformers
