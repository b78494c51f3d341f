-- uses: nightly_inserted
SELECT
    'security_prices' AS table_name,
    (SELECT count(*) FROM windows) AS num_api_queries,
    (SELECT count(*) FROM windows WHERE route = 'range') AS num_api_requests,
    (SELECT count(*) FROM nightly_found) AS num_new_records,
    0::BIGINT AS num_update_records,
    (SELECT count(*) FROM nightly_inserted) AS num_insert_records
