-- uses: latest_encounter
-- The present build, which sees every record, and the snapshots, which see none dated after them.
SELECT 'present' AS build, day, DATE 'infinity' AS known_until FROM latest_encounter
UNION ALL
SELECT 'back_' || days, day - days, day - days
FROM (SELECT day, unnest([0, 90, 180, 270]) AS days FROM latest_encounter)
