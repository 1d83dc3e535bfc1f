-- Each valid sample's measures as one array, in table order.
WITH d AS (SELECT DISTINCT ON (id) * FROM tumor_samples),
c AS (SELECT *, CASE WHEN upper(regexp_replace(diagnosis, '^[\s\x0B\x{0085}\p{Z}]+|[\s\x0B\x{0085}\p{Z}]+$', '', 'g')) IN ('B', 'M') THEN upper(regexp_replace(diagnosis, '^[\s\x0B\x{0085}\p{Z}]+|[\s\x0B\x{0085}\p{Z}]+$', '', 'g')) END AS class FROM d),
v AS (SELECT * FROM c WHERE class IS NOT NULL AND coalesce(isfinite(radius_mean), false) AND coalesce(isfinite(texture_mean), false) AND coalesce(isfinite(perimeter_mean), false) AND coalesce(isfinite(area_mean), false) AND coalesce(isfinite(smoothness_mean), false) AND coalesce(isfinite(compactness_mean), false) AND coalesce(isfinite(concavity_mean), false) AND coalesce(isfinite(concave_points_mean), false) AND coalesce(isfinite(symmetry_mean), false) AND coalesce(isfinite(fractal_dimension_mean), false) AND coalesce(isfinite(radius_se), false) AND coalesce(isfinite(texture_se), false) AND coalesce(isfinite(perimeter_se), false) AND coalesce(isfinite(area_se), false) AND coalesce(isfinite(smoothness_se), false) AND coalesce(isfinite(compactness_se), false) AND coalesce(isfinite(concavity_se), false) AND coalesce(isfinite(concave_points_se), false) AND coalesce(isfinite(symmetry_se), false) AND coalesce(isfinite(fractal_dimension_se), false)),
idx AS (SELECT class, CAST(row_number() OVER (ORDER BY count(*) DESC, class) - 1 AS DOUBLE) AS label,
               CAST(count(*) AS BIGINT) AS n FROM v GROUP BY class),
lab AS (SELECT v.*, idx.label, ('0x' || substr(md5('42:' || CAST(v.id AS VARCHAR)), 1, 8))::BIGINT AS h
        FROM v JOIN idx USING (class))
SELECT id, [radius_mean, texture_mean, perimeter_mean, area_mean, smoothness_mean, compactness_mean, concavity_mean, concave_points_mean, symmetry_mean, fractal_dimension_mean, radius_se, texture_se, perimeter_se, area_se, smoothness_se, compactness_se, concavity_se, concave_points_se, symmetry_se, fractal_dimension_se] AS features FROM v
