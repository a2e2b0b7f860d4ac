-- uses: fact_station_status
SELECT * FROM fact_station_status
