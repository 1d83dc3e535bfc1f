-- (prediction, label) of every counted entry.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores),
counted AS (SELECT * FROM log WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT score_id, model, CAST(prediction AS DOUBLE) AS prediction, CAST(label AS DOUBLE) AS label FROM counted
