-- uses: converted_history
SELECT * FROM converted_history ORDER BY ALL NULLS FIRST LIMIT 1000
