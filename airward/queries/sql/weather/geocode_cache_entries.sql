WITH entries AS (
    SELECT file_path, entry.key AS location_id, entry.value AS fields
    FROM geocode_cache, json_each(TRY_CAST(file_body AS JSON)) AS entry
    WHERE json_type(TRY_CAST(file_body AS JSON)) = 'OBJECT'
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY file_path, entry.key)
)
SELECT
    location_id,
    TRY_CAST((fields -> 'latitude')::VARCHAR AS DOUBLE) AS lat,
    TRY_CAST((fields -> 'longitude')::VARCHAR AS DOUBLE) AS lon,
    coalesce(nullif(fields ->> 'timezone', ''), 'UTC') AS timezone,
    fields ->> 'resolved_name' AS resolved_name,
    file_path
FROM entries
WHERE lat IS NOT NULL AND lon IS NOT NULL
QUALIFY file_path = max(file_path) OVER (PARTITION BY location_id)
