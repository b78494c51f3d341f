-- uses: listed_exchanges
WITH latest AS (SELECT max(request_id) FROM whole_pages WHERE endpoint = 'exchanges_v2')
SELECT * EXCLUDE (request_id, page_no, pos)
FROM listed_exchanges
WHERE request_id = (FROM latest)
    AND length(excid) <= 100
    AND mic IS NOT NULL
    AND coalesce(length(website), 0) <= 1000
    AND list_max(list_transform([mic, acronym, name, country, country_code, city], lambda text: length(text))) <= 250
QUALIFY row_number() OVER (PARTITION BY excid, mic ORDER BY page_no, pos) = 1
UNION ALL
SELECT * FROM exchanges WHERE (FROM latest) IS NULL
