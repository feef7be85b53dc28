-- uses: encounter_counts_by_build
SELECT * EXCLUDE (build) FROM encounter_counts_by_build WHERE build = 'present'
