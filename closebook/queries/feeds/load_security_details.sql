-- uses: security_details
SELECT * FROM security_details
