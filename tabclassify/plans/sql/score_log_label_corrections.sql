-- State of every month's labels at the end of every day with a confirmation, by recomputing it.
WITH log AS (
    SELECT DISTINCT score_id, model, CAST(scored_at AS DATE) AS scored_on, prediction
    FROM screening_scores WHERE prediction IS NOT NULL
), days AS (
    SELECT DISTINCT c.score_id, greatest(CAST(confirmed_at AS DATE), scored_on) AS day
    FROM label_confirmations c JOIN log USING (score_id)
), known AS (
    SELECT d.score_id, d.day,
        arg_max(c.label, (c.confirmed_at, c.confirmation_id)) AS label,
        arg_max(c.label, (c.confirmed_at, c.confirmation_id)) FILTER (CAST(c.confirmed_at AS DATE) < d.day AND scored_on < d.day) AS earlier
    FROM days d JOIN log USING (score_id)
        JOIN label_confirmations c ON c.score_id = d.score_id AND CAST(c.confirmed_at AS DATE) <= d.day
    GROUP BY ALL
), corrected AS (
    SELECT model, date_trunc('month', scored_on) AS month, day, count(*) AS n_corrected
    FROM known JOIN log USING (score_id) WHERE earlier <> label GROUP BY ALL
), latest AS (
    SELECT c.*, k.score_id, l.prediction, arg_max(k.label, k.day) AS label,
        coalesce(max(k.earlier) FILTER (k.day = c.day), arg_max(k.label, k.day)) AS kept
    FROM corrected c JOIN log l ON l.model = c.model AND date_trunc('month', l.scored_on) = c.month
        JOIN known k ON k.score_id = l.score_id AND k.day <= c.day
    GROUP BY ALL
), counts AS (
    SELECT model, month, day, n_corrected, count(*) AS n,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (kept = 1 AND prediction = 1) AS tp0, count(*) FILTER (kept = 0 AND prediction = 1) AS fp0,
        count(*) FILTER (kept = 1 AND prediction = 0) AS fn0, count(*) FILTER (kept = 0 AND prediction = 0) AS tn0
    FROM latest GROUP BY ALL
), metrics AS (
    SELECT *, tp / (tp + fp + 1e-10) AS precision, tp / (tp + fn + 1e-10) AS recall, (tp + tn) / (n + 1e-10) AS accuracy,
        tp0 / (tp0 + fp0 + 1e-10) AS precision_before, tp0 / (tp0 + fn0 + 1e-10) AS recall_before, (tp0 + tn0) / (n + 1e-10) AS accuracy_before
    FROM counts
)
SELECT model, month, day, n_corrected, n, tp, fp, fn, tn, precision, recall, accuracy,
    2 * precision * recall / (precision + recall + 1e-10) AS f1, precision_before, recall_before, accuracy_before,
    2 * precision_before * recall_before / (precision_before + recall_before + 1e-10) AS f1_before
FROM metrics
