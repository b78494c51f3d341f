-- uses: listed_exchanges
SELECT * FROM listed_exchanges
