-- uses: series_bars
SELECT symbol, date, open, close, high, low, volume
FROM series_bars
WHERE request_id IN (
    SELECT max(request_id)
    FROM whole_pages
    WHERE endpoint = 'time_series' AND asked.series = 'ts_stock_da' AND asked.identifier IS NOT NULL
        AND list_contains(json_keys(doc), 'Meta Data') AND len(json_keys(doc)) > 1
    GROUP BY asked.identifier
)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 100
    AND date BETWEEN DATE '2024-05-01' AND DATE '2024-11-04'
