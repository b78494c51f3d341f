-- uses: index_members
SELECT * FROM index_members
