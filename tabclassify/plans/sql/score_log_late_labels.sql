-- Days until labels are confirmed, per model and month of scoring.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores WHERE prediction IS NOT NULL),
arrived AS (SELECT score_id, max(confirmed_at) AS confirmed_at FROM label_confirmations GROUP BY score_id),
d AS (
  SELECT model, CAST(date_trunc('month', scored_at) AS DATE) AS month,
         greatest(0, CAST(ceil((epoch_us(confirmed_at) - epoch_us(scored_at)) / 86400000000.0) AS INTEGER)) AS days,
         confirmed_at IS NOT NULL AS confirmed
  FROM log LEFT JOIN arrived USING (score_id))
SELECT model, month, count(*) AS n, count_if(confirmed)::BIGINT AS n_confirmed,
       quantile_disc(days, 0.5) FILTER (confirmed) AS median_days,
       quantile_disc(days, 0.95) FILTER (confirmed) AS p95_days,
       max(days) FILTER (confirmed) AS max_days
FROM d GROUP BY model, month
