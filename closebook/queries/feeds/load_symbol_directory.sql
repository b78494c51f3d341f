-- uses: directory
SELECT * FROM directory
