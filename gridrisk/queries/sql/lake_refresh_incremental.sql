-- uses: lake_refresh
SELECT * FROM lake_refresh
