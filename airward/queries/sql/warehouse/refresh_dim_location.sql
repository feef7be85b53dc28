-- uses: town_residents
SELECT location_id, min(city) AS city, 'MA' AS state, min(zip) AS zip, min(lat) AS lat, min(lon) AS lon
FROM town_residents
GROUP BY location_id
