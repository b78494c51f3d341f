-- uses: nightly_inserted
SELECT * FROM security_prices
UNION ALL
SELECT * FROM nightly_inserted
