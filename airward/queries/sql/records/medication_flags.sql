-- uses: medication_flags_by_build
SELECT * EXCLUDE (build) FROM medication_flags_by_build WHERE build = 'present'
