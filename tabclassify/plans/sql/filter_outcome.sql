-- False negatives: counted entries with label 1.0 and prediction 0.0.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores),
counted AS (SELECT * FROM log WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT score_id, sample_id, model, scored_at, label, prediction FROM counted
WHERE label = 1.0 AND prediction = 0.0
