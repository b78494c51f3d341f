-- uses: records
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY page_no, pos) AS seq,
    asked.identifier AS identifier,
    asked.tag AS tag,
    CASE WHEN length(record ->> 'date') = 10 THEN try_cast(record ->> 'date' AS DATE) END AS date,
    nullif(try_cast(record ->> 'value' AS DOUBLE), 'NaN'::DOUBLE) AS value
FROM records
WHERE endpoint = 'history_v2'
