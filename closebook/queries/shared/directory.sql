-- uses: whole_pages
-- The lines of the symbol directories.
WITH
files AS (
    SELECT
        request_id, asked.identifier AS listing, fetched_at,
        list_transform(
            list_filter(regexp_split_to_array(body, '\r?\n'), lambda line, i: i = 1 OR line <> ''),
            lambda line: list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            )
        ) AS lines,
        list_position(lines[1], 'Symbol') AS symbol_at,
        list_position(lines[1], 'Name') AS name_at
    FROM whole_pages
    WHERE endpoint = 'symbols' AND asked.identifier IN ('NYSE', 'AMEX', 'NASDAQ', 'ETF')
)
SELECT
    request_id,
    nullif(regexp_replace(fields[symbol_at], '^\s+|\s+$', '', 'g'), '') AS symbol,
    listing,
    replace(nullif(regexp_replace(fields[name_at], '^\s+|\s+$', '', 'g'), ''), '&#39;', chr(8217)) AS name,
    fetched_at AS update_dt
FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS fields FROM files WHERE symbol_at > 0 AND name_at > 0)
