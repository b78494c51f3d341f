-- Every non-empty line after the header of a history file, its values, and whether it is valid.
SELECT
    path,
    line_no,
    fields[list_position(header, 'Symbol')] AS symbol,
    try_strptime(fields[list_position(header, 'Datetime')], '%Y-%m-%d %H:%M:%S') AS utc_time,
    utc_time::DATE AS date,
    try_cast(regexp_extract(fields[list_position(header, 'open')], '^[-+]?[0-9]+$') AS BIGINT) AS open,
    try_cast(regexp_extract(fields[list_position(header, 'high')], '^[-+]?[0-9]+$') AS BIGINT) AS high,
    try_cast(regexp_extract(fields[list_position(header, 'low')], '^[-+]?[0-9]+$') AS BIGINT) AS low,
    try_cast(regexp_extract(fields[list_position(header, 'close')], '^[-+]?[0-9]+$') AS BIGINT) AS close,
    try_cast(regexp_extract(fields[list_position(header, 'adjusted_close')], '^[-+]?[0-9]+$') AS BIGINT)
        AS adjusted_close,
    try_cast(regexp_extract(fields[list_position(header, 'volume')], '^[-+]?[0-9]+$') AS BIGINT) AS volume,
    try_cast(regexp_extract(fields[list_position(header, 'dividend_amount')], '^[-+]?[0-9]+$') AS BIGINT)
        AS dividend_amount,
    try_cast(regexp_extract(fields[list_position(header, 'split_coefficient')], '^[-+]?[0-9]+$') AS BIGINT)
        AS split_coefficient,
    coalesce(len(fields) = len(header) AND symbol <> '' AND utc_time IS NOT NULL, false) AS valid
FROM (
    SELECT
        path, string_split(lines[1], chr(9)) AS header,
        string_split(unnest(lines[2:]), chr(9)) AS fields, unnest(range(1, len(lines))) AS line_no
    FROM (SELECT path, regexp_split_to_array(content, '\r?\n') AS lines FROM history_files)
)
WHERE fields <> ['']
