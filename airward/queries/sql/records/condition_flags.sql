-- uses: condition_flags_by_build
SELECT * EXCLUDE (build) FROM condition_flags_by_build WHERE build = 'present'
