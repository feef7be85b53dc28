-- uses: features_by_build
SELECT * EXCLUDE (layout, build, in_cohort) FROM features_by_build WHERE layout = 'legacy' AND build = 'present'
