-- uses: patient_listing
SELECT patient_id, field[1] AS page_section, field[2] AS field_name, field[3] AS field_value
FROM (
    SELECT patient_id, unnest([
        ['profile', 'Patient ID', patient_id],
        ['profile', 'Age', age::VARCHAR],
        ['profile', 'Gender', gender],
        ['profile', 'City', city],
        ['profile', 'State', state],
        ['profile', 'EHR Level', ehr_risk_level],
        ['profile', 'Oxygen', if(uses_oxygen = 1, 'Yes', 'No')],
        ['profile', 'Diagnoses', ['None', 'Asthma', 'COPD', 'Asthma, COPD'][1 + has_asthma + 2 * has_copd]],
        ['snapshot', 'EHR Score', ehr_risk_score::VARCHAR],
        ['snapshot', 'Location', location_id],
        ['snapshot', 'AQI', aqi::VARCHAR],
        ['snapshot', 'Weather Score', weather_risk_score::VARCHAR],
        ['snapshot', 'Final Score', round(final_risk_score::DECIMAL(24, 8), 2)::VARCHAR],
        ['snapshot', 'Risk Level', final_risk_level]
    ]) AS field
    FROM patient_listing
)
