WITH delivered AS (
    SELECT id, max(CASE WHEN upper(regexp_replace(diagnosis, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'M' THEN 1.0::DOUBLE
                        WHEN upper(regexp_replace(diagnosis, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'B' THEN 0.0::DOUBLE END) AS delivered
    FROM tumor_samples GROUP BY id
), confirmed AS (
    SELECT sample_id AS id, arg_max(c.label, (confirmed_at, confirmation_id)) AS confirmed
    FROM label_confirmations c JOIN screening_scores USING (score_id) GROUP BY ALL
)
SELECT id, delivered, confirmed, coalesce(confirmed, delivered) AS label, coalesce(confirmed <> delivered, false) AS conflict
FROM delivered LEFT JOIN confirmed USING (id)
