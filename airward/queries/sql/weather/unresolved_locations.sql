-- uses: refresh_geocode_cache
SELECT location_id, count(*) AS lookups, max(fetched_at) AS last_lookup
FROM geocode_responses ANTI JOIN refresh_geocode_cache USING (location_id)
GROUP BY ALL
