-- uses: geocode_cache_entries, geocode_pick
SELECT location_id, lat, lon, timezone, resolved_name, 'cached' AS origin FROM geocode_cache_entries
UNION ALL
SELECT location_id, lat, lon, timezone, resolved_name, 'added'
FROM geocode_pick ANTI JOIN geocode_cache_entries USING (location_id)
