WITH answers AS (
    SELECT *, json_extract(TRY_CAST(response_body AS JSON), '$.results[*]') AS results FROM geocode_responses
),
matched AS (
    SELECT *, list_position(
        [list_contains(result ->> '$.postcodes[*]', nullif(trim(zip, ' '), '')) FOR result IN results], true
    ) AS zip_position
    FROM answers
),
picks AS (SELECT *, results[coalesce(zip_position, 1)] AS pick FROM matched)
SELECT
    location_id,
    TRY_CAST((pick -> 'latitude')::VARCHAR AS DOUBLE) AS lat,
    TRY_CAST((pick -> 'longitude')::VARCHAR AS DOUBLE) AS lon,
    coalesce(nullif(pick ->> 'timezone', ''), 'UTC') AS timezone,
    pick ->> 'name' AS resolved_name,
    coalesce(zip_position, 1) AS result_number,
    zip_position IS NOT NULL AS by_zip
FROM picks
WHERE lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at, response_body, zip NULLS FIRST) = 1
