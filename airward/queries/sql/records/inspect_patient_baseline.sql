-- uses: build_patient_baseline
SELECT (row_number() OVER (ORDER BY patient_id))::INT AS list_rank, *, count(*) OVER () AS total_rows
FROM build_patient_baseline
QUALIFY list_rank <= 10
