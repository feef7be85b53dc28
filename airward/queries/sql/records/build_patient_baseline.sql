-- uses: baseline_by_layout
SELECT * EXCLUDE (layout) FROM baseline_by_layout WHERE layout = 'modern'
