-- uses: converted_history
SELECT * FROM converted_history
