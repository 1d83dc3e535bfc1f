-- One row per score_id.
SELECT DISTINCT ON (score_id) * FROM screening_scores
