-- Score-log entries against delivered samples, per model.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores),
ids AS (SELECT DISTINCT id FROM tumor_samples),
j AS (SELECT l.*, i.id IS NOT NULL AS matched,
             CASE WHEN probability IS NOT NULL THEN probability[2] ELSE raw_prediction[2] END AS score
      FROM log l LEFT JOIN ids i ON l.sample_id = i.id)
SELECT model, CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count_if(matched) AS BIGINT) AS n_matched,
       CAST(count_if(NOT matched) AS BIGINT) AS n_orphan,
       CAST(count_if(label IS NULL) AS BIGINT) AS n_unlabelled,
       CAST(count_if(prediction IS NULL) AS BIGINT) AS n_failed,
       CAST(count_if(isnan(score)) AS BIGINT) AS n_nan_score,
       CAST(count(DISTINCT CASE WHEN matched THEN sample_id END) AS BIGINT) AS n_samples
FROM j GROUP BY model
