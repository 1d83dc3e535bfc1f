-- Raw diagnosis values with their class, rows and distinct ids.
SELECT diagnosis AS raw_diagnosis,
       CASE WHEN upper(regexp_replace(diagnosis, '^[\s\x0B\x{0085}\p{Z}]+|[\s\x0B\x{0085}\p{Z}]+$', '', 'g')) IN ('B', 'M') THEN upper(regexp_replace(diagnosis, '^[\s\x0B\x{0085}\p{Z}]+|[\s\x0B\x{0085}\p{Z}]+$', '', 'g')) END AS class,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_ids
FROM tumor_samples GROUP BY diagnosis
