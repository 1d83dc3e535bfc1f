-- Every sample's rank by comparing it with all samples of the other class.
WITH log AS (
    SELECT DISTINCT score_id, model, sample_id, scored_at, label,
        CASE WHEN probability IS NOT NULL THEN probability[2] ELSE raw_prediction[2] END AS score
    FROM screening_scores
), latest AS (
    SELECT model, sample_id, arg_max(label, (scored_at, score_id)) AS label, arg_max(score, (scored_at, score_id)) AS score
    FROM log WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) GROUP BY ALL
), pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, a.sample_id, a.label, a.score AS a, b.score AS b
    FROM latest a JOIN latest b ON a.sample_id = b.sample_id AND a.label = b.label AND a.model < b.model
), ranks AS (
    SELECT x.model_a, x.model_b, x.label, x.sample_id,
        avg(CASE WHEN x.a = y.a THEN 0.5 WHEN (x.a > y.a) = (x.label = 1) THEN 1 ELSE 0 END) AS a,
        avg(CASE WHEN x.b = y.b THEN 0.5 WHEN (x.b > y.b) = (x.label = 1) THEN 1 ELSE 0 END) AS b
    FROM pairs x LEFT JOIN pairs y ON x.model_a = y.model_a AND x.model_b = y.model_b AND x.label <> y.label
    GROUP BY ALL
)
SELECT model_a, model_b, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label <> 1) AS n_neg,
    avg(a) FILTER (label = 1 AND a_known) AS auc_a, avg(b) FILTER (label = 1 AND a_known) AS auc_b,
    sqrt(var_samp(a - b) FILTER (label = 1 AND a_known) / count(*) FILTER (label = 1)
         + var_samp(a - b) FILTER (label <> 1 AND a_known) / count(*) FILTER (label <> 1)) AS std_error
FROM (SELECT *, count(*) FILTER (label = 1) OVER w > 0 AND count(*) FILTER (label <> 1) OVER w > 0 AS a_known
      FROM ranks WINDOW w AS (PARTITION BY model_a, model_b))
GROUP BY ALL
