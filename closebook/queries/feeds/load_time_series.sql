-- uses: series_bars
SELECT * FROM series_bars
