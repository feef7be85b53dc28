-- uses: town_residents
SELECT location_id, city, state, min(zip) AS zip, min(lat) AS lat, min(lon) AS lon, count(*) AS patient_count
FROM town_residents
GROUP BY ALL
