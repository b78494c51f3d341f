-- Every response with its body as a JSON object, if it is one, and whether it can answer its page.
SELECT
    *,
    CASE
        WHEN endpoint IN ('securities_v1', 'exchanges_v1', 'prices_v1', 'exchange_prices_v1') THEN 'data'
        WHEN endpoint IN ('exchange_prices_v2', 'prices_v2') THEN 'stock_prices'
        WHEN endpoint = 'exchanges_v2' THEN 'stock_exchanges'
        WHEN endpoint = 'securities_v2' THEN 'securities'
        WHEN endpoint = 'history_v2' THEN 'historical_data'
    END AS list_name,
    CASE WHEN list_name = 'data' THEN 'numbered' WHEN list_name IS NULL THEN 'none' ELSE 'cursor' END AS paging,
    CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc,
    CASE WHEN json_type(doc -> list_name) = 'ARRAY' THEN json_array_length(doc -> list_name) END AS list_length,
    coalesce(status = 200, false) AND CASE
        WHEN endpoint IN ('symbols', 'index_members') THEN body IS NOT NULL
        WHEN paging = 'cursor' THEN list_length IS NOT NULL
        ELSE doc IS NOT NULL
    END AS usable
FROM raw_payloads
