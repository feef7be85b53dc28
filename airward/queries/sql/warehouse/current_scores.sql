-- uses: ranked_scores
SELECT * EXCLUDE (list_rank) FROM ranked_scores WHERE list_rank = 1
