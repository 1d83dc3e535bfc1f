-- Label and class-1 probability of each counted forest entry.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores),
counted AS (SELECT * FROM log WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT score_id, model, label, probability[2] AS score FROM counted WHERE probability IS NOT NULL
