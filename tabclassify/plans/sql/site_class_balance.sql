-- Per site: distinct samples, valid B and M, invalid, malignant share.
WITH d AS (SELECT DISTINCT ON (id) * FROM tumor_samples),
c AS (SELECT *, CASE WHEN upper(regexp_replace(diagnosis, '^[\s\x0B\x{0085}\p{Z}]+|[\s\x0B\x{0085}\p{Z}]+$', '', 'g')) IN ('B', 'M') THEN upper(regexp_replace(diagnosis, '^[\s\x0B\x{0085}\p{Z}]+|[\s\x0B\x{0085}\p{Z}]+$', '', 'g')) END AS class FROM d),
k AS (SELECT site_id, class IS NOT NULL AND coalesce(isfinite(radius_mean), false) AND coalesce(isfinite(texture_mean), false) AND coalesce(isfinite(perimeter_mean), false) AND coalesce(isfinite(area_mean), false) AND coalesce(isfinite(smoothness_mean), false) AND coalesce(isfinite(compactness_mean), false) AND coalesce(isfinite(concavity_mean), false) AND coalesce(isfinite(concave_points_mean), false) AND coalesce(isfinite(symmetry_mean), false) AND coalesce(isfinite(fractal_dimension_mean), false) AND coalesce(isfinite(radius_se), false) AND coalesce(isfinite(texture_se), false) AND coalesce(isfinite(perimeter_se), false) AND coalesce(isfinite(area_se), false) AND coalesce(isfinite(smoothness_se), false) AND coalesce(isfinite(compactness_se), false) AND coalesce(isfinite(concavity_se), false) AND coalesce(isfinite(concave_points_se), false) AND coalesce(isfinite(symmetry_se), false) AND coalesce(isfinite(fractal_dimension_se), false) AS ok, class FROM c),
g AS (SELECT site_id, count(*) AS n_samples, count_if(ok AND class = 'B') AS n_b,
             count_if(ok AND class = 'M') AS n_m, count_if(NOT ok) AS n_invalid FROM k GROUP BY site_id)
SELECT s.site_id, s.site_code, CAST(coalesce(n_samples, 0) AS BIGINT) AS n_samples,
       CAST(coalesce(n_b, 0) AS BIGINT) AS n_b, CAST(coalesce(n_m, 0) AS BIGINT) AS n_m,
       CAST(coalesce(n_invalid, 0) AS BIGINT) AS n_invalid,
       CASE WHEN coalesce(n_b, 0) + coalesce(n_m, 0) = 0 THEN NULL ELSE n_m / (n_b + n_m) END AS malignant_share
FROM sites s LEFT JOIN g USING (site_id)
