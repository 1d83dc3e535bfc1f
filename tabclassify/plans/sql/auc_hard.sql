-- Balanced accuracy of each model's 0/1 decisions.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores),
counted AS (SELECT * FROM log WHERE label IS NOT NULL AND prediction IS NOT NULL),
counts AS (
  SELECT model,
         CAST(count(*) AS BIGINT) AS n,
         CAST(count_if(label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count_if(label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count_if(label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count_if(label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM counted GROUP BY model),
m AS (
  SELECT *, tp / (tp + fp + 1e-10) AS precision, tp / (tp + fn + 1e-10) AS recall,
         (tp + tn) / (n + 1e-10) AS accuracy,
         CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL
              ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc_hard
  FROM counts),
mf AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM m)
SELECT model, auc_hard FROM mf
