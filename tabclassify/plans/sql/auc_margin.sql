-- Exact ROC area of the logged margin of each linear model.
WITH log AS (SELECT DISTINCT ON (score_id) * FROM screening_scores),
counted AS (SELECT * FROM log WHERE label IS NOT NULL AND prediction IS NOT NULL),
s AS (SELECT model, label, raw_prediction[2] AS score FROM counted
      WHERE probability IS NULL AND raw_prediction[2] IS NOT NULL AND NOT isnan(raw_prediction[2])),
c AS (SELECT model, score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM s GROUP BY model, score),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp FROM c)
SELECT model, CAST(sum(pos + neg) AS BIGINT) AS n_scored,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(CAST(neg AS DOUBLE) * (2 * tp - pos)) / (2.0 * sum(pos) * sum(neg)) END AS auc_margin
FROM cum GROUP BY model
