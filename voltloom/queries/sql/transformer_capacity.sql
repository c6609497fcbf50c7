-- uses: conform_transformers
SELECT transformer_id, max(capacity_kva) AS capacity_kva FROM conform_transformers GROUP BY ALL
