-- uses: whole_pages
-- The rows of each members page's first table. This states only the entities that such pages commonly use.
WITH
tables AS (
    SELECT
        request_id, asked.identifier AS index_name,
        regexp_extract_all(regexp_extract(body, '(?s)<table.*?</table>'), '(?s)<tr.*?</tr>')
            .list_transform(lambda tr: if(
                regexp_matches(tr, '<th\b'),
                regexp_extract_all(tr, '(?s)<th\b.*?</th>'),
                regexp_extract_all(tr, '(?s)<td\b.*?</td>')
            ))
            .list_filter(lambda cells: len(cells) > 0)
            .list_transform(lambda cells: list_transform(cells, lambda cell: replace(
                nullif(nullif(regexp_replace(cell, '<[^>]*>', '', 'g'), ''), chr(10)), chr(10), ''
            ).replace('&nbsp;', chr(160)).replace('&quot;', '"').replace('&#39;', chr(39)).replace('&amp;', '&')))
            AS grid,
        list_transform(grid[1], lambda cell: regexp_replace(cell, '\[\d\]', '', 'g')) AS header
    FROM whole_pages
    WHERE endpoint = 'index_members'
)
SELECT
    request_id, row_no, index_name,
    cells[list_position(header, 'Ticker symbol')] AS symbol,
    cells[list_position(header, 'Security')] AS organization,
    cells[list_position(header, 'GICS Sector')] AS sector,
    cells[list_position(header, 'GICS Sub Industry')] AS industry
FROM (
    SELECT * EXCLUDE (grid), unnest(grid[2:]) AS cells, generate_subscripts(grid[2:], 1)::INT AS row_no
    FROM tables
    WHERE list_has_all(header, ['Ticker symbol', 'Security', 'GICS Sector', 'GICS Sub Industry'])
)
