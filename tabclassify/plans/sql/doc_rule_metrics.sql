-- A repetition rule over labelled documents: counts, smoothed metrics, hard and score AUC.
WITH s AS (
  SELECT CAST(1 - l.quality AS DOUBLE) AS label,
         1 - len(list_distinct(string_split(d.text, ' '))) / len(string_split(d.text, ' ')) AS score
  FROM documents d JOIN labels l USING (doc_id)
  WHERE d.text IS NOT NULL AND d.n_chars IS NOT NULL AND l.quality IS NOT NULL),
p AS (SELECT *, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM s),
counts AS (
  SELECT CAST(count(*) AS BIGINT) AS n,
         CAST(count_if(label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count_if(label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count_if(label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count_if(label = 0 AND prediction = 0) AS BIGINT) AS tn FROM p),
c AS (SELECT score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM p GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tpc FROM c),
auc AS (SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                    ELSE sum(CAST(neg AS DOUBLE) * (2 * tpc - pos)) / (2.0 * sum(pos) * sum(neg)) END AS auc_score
        FROM cum),
m AS (SELECT *, tp / (tp + fp + 1e-10) AS precision, tp / (tp + fn + 1e-10) AS recall,
             (tp + tn) / (n + 1e-10) AS accuracy FROM counts)
SELECT tp, fp, fn, tn, precision, recall, accuracy,
       2 * precision * recall / (precision + recall + 1e-10) AS f1,
       CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc_hard,
       auc_score
FROM m, auc
