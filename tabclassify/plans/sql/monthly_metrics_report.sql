-- Counts and smoothed metrics per model and UTC month of scoring.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores),
counted AS (SELECT * FROM log WHERE label IS NOT NULL AND prediction IS NOT NULL),
counts AS (
  SELECT model, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS n,
         CAST(count_if(label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count_if(label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count_if(label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count_if(label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM counted GROUP BY ALL),
m AS (SELECT *, tp / (tp + fp + 1e-10) AS precision, tp / (tp + fn + 1e-10) AS recall,
             (tp + tn) / (n + 1e-10) AS accuracy FROM counts)
SELECT model, month, n, tp, fp, fn, tn, precision, recall, accuracy,
       2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM m
