-- Exact trapezoid ROC area of each model's score.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores),
counted AS (SELECT * FROM log WHERE label IS NOT NULL AND prediction IS NOT NULL),
scored AS (
  SELECT model, label,
         CASE WHEN probability IS NOT NULL THEN probability[2] ELSE raw_prediction[2] END AS score
  FROM counted),
s AS (SELECT * FROM scored WHERE score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT model, score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM s GROUP BY model, score),
cum AS (
  SELECT *,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
         row_number() OVER (PARTITION BY model ORDER BY score DESC) AS rank
  FROM c),
tot AS (SELECT model, sum(pos) AS P, sum(neg) AS N, count(*) AS n_distinct FROM c GROUP BY model),
auc AS (
  SELECT model, CAST(sum(pos + neg) AS BIGINT) AS n_scored,
         CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
              ELSE sum(CAST(neg AS DOUBLE) * (2 * tp - pos)) / (2.0 * sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY model)
SELECT model, n_scored, auc FROM auc
