-- Counts and smoothed metrics per sending site and model.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores),
counted AS (SELECT * FROM log WHERE label IS NOT NULL AND prediction IS NOT NULL),
samples AS (SELECT DISTINCT ON (id) id, site_id FROM tumor_samples),
j AS (SELECT c.*, s.site_id, t.site_code FROM counted c JOIN samples s ON c.sample_id = s.id
      JOIN sites t ON t.site_id = s.site_id),
counts AS (
  SELECT site_id, site_code, model, CAST(count(*) AS BIGINT) AS n,
         CAST(count_if(label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count_if(label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count_if(label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count_if(label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM j GROUP BY ALL),
m AS (SELECT *, tp / (tp + fp + 1e-10) AS precision, tp / (tp + fn + 1e-10) AS recall,
             (tp + tn) / (n + 1e-10) AS accuracy FROM counts)
SELECT site_id, site_code, model, n, tp, fp, fn, tn, precision, recall, accuracy,
       2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM m
