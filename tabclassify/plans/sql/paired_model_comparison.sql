-- Outcomes of each pair of models on the samples that both have scored.
WITH log AS (
  SELECT DISTINCT ON (score_id) * FROM screening_scores
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND sample_id IS NOT NULL AND model IS NOT NULL),
latest AS (
  SELECT sample_id, model, prediction = label AS ok FROM log
  QUALIFY row_number() OVER (PARTITION BY sample_id, model ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
FROM latest a JOIN latest b ON a.sample_id = b.sample_id AND a.model < b.model
GROUP BY a.model, b.model
