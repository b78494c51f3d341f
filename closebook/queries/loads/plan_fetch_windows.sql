-- uses: windows
SELECT * FROM windows
