-- uses: builds
SELECT
    build,
    patient AS patient_id,
    max(text LIKE '%OXYGEN%')::INT AS uses_oxygen,
    max(regexp_matches(text, 'PREDNISONE|PREDNISOLONE|DEXAMETHASONE|HYDROCORTISONE'))::INT AS uses_steroid,
    max(regexp_matches(
        text,
        'ALBUTEROL|SALBUTAMOL|IPRATROPIUM|TIOTROPIUM|FORMOTEROL|SALMETEROL|'
        || 'FLUTICASONE|BUDESONIDE|BECLOMETHASONE|INHALER|BRONCHODILATOR'
    ))::INT AS uses_inhaler,
    max(regexp_matches(text, 'THEOPHYLLINE|MONTELUKAST|ZAFIRLUKAST|ROFLUMILAST'))::INT AS uses_respiratory_med
FROM (SELECT *, upper(coalesce(description, '')) AS text FROM medications)
JOIN builds ON start_date <= day AND (stop_date IS NULL OR stop_date >= day - 90)
WHERE patient IS NOT NULL
GROUP BY ALL
