-- uses: provider_readings
SELECT * FROM provider_readings
