SELECT kind, id, code, name, if(list_has_any(identifiers, ['QZ', 'QJDW']), 'identifier', 'query') AS matched_by
FROM (
    SELECT 'security' AS kind, secid AS id, ticker AS code, name, [secid, ticker, figi] AS identifiers FROM securities
    UNION ALL
    SELECT 'exchange', excid, mic, name, [excid, mic, acronym] FROM exchanges
)
WHERE matched_by = 'identifier' OR name ILIKE '%VEL%' OR code ILIKE '%VEL%'
