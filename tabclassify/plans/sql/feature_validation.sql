-- Null, NaN, infinite and negative counts and finite range of each measure over distinct samples.
WITH d AS (SELECT DISTINCT ON (id) * FROM tumor_samples),
f AS (
SELECT 'radius_mean' AS column_name, 1 AS position,
       CAST(count_if(radius_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(radius_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(radius_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(radius_mean) AND radius_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(radius_mean) THEN radius_mean END) AS min_value, max(CASE WHEN isfinite(radius_mean) THEN radius_mean END) AS max_value
FROM d
UNION ALL
SELECT 'texture_mean' AS column_name, 2 AS position,
       CAST(count_if(texture_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(texture_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(texture_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(texture_mean) AND texture_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(texture_mean) THEN texture_mean END) AS min_value, max(CASE WHEN isfinite(texture_mean) THEN texture_mean END) AS max_value
FROM d
UNION ALL
SELECT 'perimeter_mean' AS column_name, 3 AS position,
       CAST(count_if(perimeter_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(perimeter_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(perimeter_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(perimeter_mean) AND perimeter_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(perimeter_mean) THEN perimeter_mean END) AS min_value, max(CASE WHEN isfinite(perimeter_mean) THEN perimeter_mean END) AS max_value
FROM d
UNION ALL
SELECT 'area_mean' AS column_name, 4 AS position,
       CAST(count_if(area_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(area_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(area_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(area_mean) AND area_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(area_mean) THEN area_mean END) AS min_value, max(CASE WHEN isfinite(area_mean) THEN area_mean END) AS max_value
FROM d
UNION ALL
SELECT 'smoothness_mean' AS column_name, 5 AS position,
       CAST(count_if(smoothness_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(smoothness_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(smoothness_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(smoothness_mean) AND smoothness_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(smoothness_mean) THEN smoothness_mean END) AS min_value, max(CASE WHEN isfinite(smoothness_mean) THEN smoothness_mean END) AS max_value
FROM d
UNION ALL
SELECT 'compactness_mean' AS column_name, 6 AS position,
       CAST(count_if(compactness_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(compactness_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(compactness_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(compactness_mean) AND compactness_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(compactness_mean) THEN compactness_mean END) AS min_value, max(CASE WHEN isfinite(compactness_mean) THEN compactness_mean END) AS max_value
FROM d
UNION ALL
SELECT 'concavity_mean' AS column_name, 7 AS position,
       CAST(count_if(concavity_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(concavity_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(concavity_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(concavity_mean) AND concavity_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(concavity_mean) THEN concavity_mean END) AS min_value, max(CASE WHEN isfinite(concavity_mean) THEN concavity_mean END) AS max_value
FROM d
UNION ALL
SELECT 'concave_points_mean' AS column_name, 8 AS position,
       CAST(count_if(concave_points_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(concave_points_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(concave_points_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(concave_points_mean) AND concave_points_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(concave_points_mean) THEN concave_points_mean END) AS min_value, max(CASE WHEN isfinite(concave_points_mean) THEN concave_points_mean END) AS max_value
FROM d
UNION ALL
SELECT 'symmetry_mean' AS column_name, 9 AS position,
       CAST(count_if(symmetry_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(symmetry_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(symmetry_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(symmetry_mean) AND symmetry_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(symmetry_mean) THEN symmetry_mean END) AS min_value, max(CASE WHEN isfinite(symmetry_mean) THEN symmetry_mean END) AS max_value
FROM d
UNION ALL
SELECT 'fractal_dimension_mean' AS column_name, 10 AS position,
       CAST(count_if(fractal_dimension_mean IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(fractal_dimension_mean)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(fractal_dimension_mean)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(fractal_dimension_mean) AND fractal_dimension_mean < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(fractal_dimension_mean) THEN fractal_dimension_mean END) AS min_value, max(CASE WHEN isfinite(fractal_dimension_mean) THEN fractal_dimension_mean END) AS max_value
FROM d
UNION ALL
SELECT 'radius_se' AS column_name, 11 AS position,
       CAST(count_if(radius_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(radius_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(radius_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(radius_se) AND radius_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(radius_se) THEN radius_se END) AS min_value, max(CASE WHEN isfinite(radius_se) THEN radius_se END) AS max_value
FROM d
UNION ALL
SELECT 'texture_se' AS column_name, 12 AS position,
       CAST(count_if(texture_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(texture_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(texture_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(texture_se) AND texture_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(texture_se) THEN texture_se END) AS min_value, max(CASE WHEN isfinite(texture_se) THEN texture_se END) AS max_value
FROM d
UNION ALL
SELECT 'perimeter_se' AS column_name, 13 AS position,
       CAST(count_if(perimeter_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(perimeter_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(perimeter_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(perimeter_se) AND perimeter_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(perimeter_se) THEN perimeter_se END) AS min_value, max(CASE WHEN isfinite(perimeter_se) THEN perimeter_se END) AS max_value
FROM d
UNION ALL
SELECT 'area_se' AS column_name, 14 AS position,
       CAST(count_if(area_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(area_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(area_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(area_se) AND area_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(area_se) THEN area_se END) AS min_value, max(CASE WHEN isfinite(area_se) THEN area_se END) AS max_value
FROM d
UNION ALL
SELECT 'smoothness_se' AS column_name, 15 AS position,
       CAST(count_if(smoothness_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(smoothness_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(smoothness_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(smoothness_se) AND smoothness_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(smoothness_se) THEN smoothness_se END) AS min_value, max(CASE WHEN isfinite(smoothness_se) THEN smoothness_se END) AS max_value
FROM d
UNION ALL
SELECT 'compactness_se' AS column_name, 16 AS position,
       CAST(count_if(compactness_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(compactness_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(compactness_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(compactness_se) AND compactness_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(compactness_se) THEN compactness_se END) AS min_value, max(CASE WHEN isfinite(compactness_se) THEN compactness_se END) AS max_value
FROM d
UNION ALL
SELECT 'concavity_se' AS column_name, 17 AS position,
       CAST(count_if(concavity_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(concavity_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(concavity_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(concavity_se) AND concavity_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(concavity_se) THEN concavity_se END) AS min_value, max(CASE WHEN isfinite(concavity_se) THEN concavity_se END) AS max_value
FROM d
UNION ALL
SELECT 'concave_points_se' AS column_name, 18 AS position,
       CAST(count_if(concave_points_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(concave_points_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(concave_points_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(concave_points_se) AND concave_points_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(concave_points_se) THEN concave_points_se END) AS min_value, max(CASE WHEN isfinite(concave_points_se) THEN concave_points_se END) AS max_value
FROM d
UNION ALL
SELECT 'symmetry_se' AS column_name, 19 AS position,
       CAST(count_if(symmetry_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(symmetry_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(symmetry_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(symmetry_se) AND symmetry_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(symmetry_se) THEN symmetry_se END) AS min_value, max(CASE WHEN isfinite(symmetry_se) THEN symmetry_se END) AS max_value
FROM d
UNION ALL
SELECT 'fractal_dimension_se' AS column_name, 20 AS position,
       CAST(count_if(fractal_dimension_se IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(fractal_dimension_se)) AS BIGINT) AS n_nan,
       CAST(count_if(isinf(fractal_dimension_se)) AS BIGINT) AS n_infinite,
       CAST(count_if(isfinite(fractal_dimension_se) AND fractal_dimension_se < 0) AS BIGINT) AS n_negative,
       min(CASE WHEN isfinite(fractal_dimension_se) THEN fractal_dimension_se END) AS min_value, max(CASE WHEN isfinite(fractal_dimension_se) THEN fractal_dimension_se END) AS max_value
FROM d)
SELECT *, n_null = 0 AND n_nan = 0 AND n_infinite = 0 AS ok FROM f
