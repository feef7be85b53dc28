-- uses: refresh_dim_location, current_scores
SELECT
    location_id, city,
    city || ' — ' || location_id AS label_text,
    (row_number() OVER (ORDER BY city, location_id))::INT AS list_rank
FROM refresh_dim_location SEMI JOIN current_scores USING (location_id)
