WITH answers AS (
    SELECT location_id, polled_at, feed, TRY_CAST(response_body AS JSON) -> 'current' AS fields
    FROM provider_payloads
    WHERE json_type(TRY_CAST(response_body AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (
        PARTITION BY location_id, polled_at, feed ORDER BY received_at DESC, response_body DESC
    ) = 1
)
SELECT
    location_id, polled_at, w.fields AS weather, a.fields AS air,
    coalesce(nullif(w.fields ->> 'time', ''), nullif(a.fields ->> 'time', '')) AS local_time
FROM answers AS w JOIN answers AS a USING (location_id, polled_at)
WHERE w.feed = 'weather' AND a.feed = 'air'
