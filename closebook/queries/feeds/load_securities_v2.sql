-- uses: listed_securities
SELECT * FROM listed_securities
