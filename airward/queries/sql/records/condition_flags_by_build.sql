-- uses: builds
SELECT
    build,
    patient AS patient_id,
    max(text LIKE '%ASTHMA%')::INT AS has_asthma,
    max(regexp_matches(text, 'CHRONIC OBSTRUCTIVE|\bCOPD\b|EMPHYSEMA'))::INT AS has_copd,
    max(text LIKE '%EMPHYSEMA%')::INT AS has_emphysema,
    max(text LIKE '%CHRONIC BRONCHITIS%')::INT AS has_chronic_bronchitis,
    max(recent AND text LIKE '%PNEUMONIA%')::INT AS recent_pneumonia,
    max(recent AND regexp_matches(text, 'SINUSITIS|RESPIRATORY INFECTION'))::INT AS recent_respiratory_infection
FROM (
    SELECT *, upper(coalesce(description, '')) AS text, coalesce(start_date >= day - 90, false) AS recent
    FROM conditions JOIN builds ON start_date IS NULL OR start_date <= known_until
)
WHERE patient IS NOT NULL
GROUP BY ALL
