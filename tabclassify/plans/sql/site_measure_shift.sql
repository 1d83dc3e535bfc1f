-- Shares of values up to each value of a measure, for every site and all others.
WITH samples AS (
    SELECT DISTINCT id, site_id, radius_mean, texture_mean, perimeter_mean, area_mean, smoothness_mean, compactness_mean, concavity_mean, concave_points_mean, symmetry_mean, fractal_dimension_mean, radius_se, texture_se, perimeter_se, area_se, smoothness_se, compactness_se, concavity_se, concave_points_se, symmetry_se, fractal_dimension_se FROM tumor_samples
), long AS (
    UNPIVOT samples ON radius_mean, texture_mean, perimeter_mean, area_mean, smoothness_mean, compactness_mean, concavity_mean, concave_points_mean, symmetry_mean, fractal_dimension_mean, radius_se, texture_se, perimeter_se, area_se, smoothness_se, compactness_se, concavity_se, concave_points_se, symmetry_se, fractal_dimension_se INTO NAME measure VALUE x
), finite AS (
    SELECT site_id, measure, x + 0.0 AS x FROM long WHERE isfinite(x)
), sites AS (
    SELECT site_id, measure FROM (SELECT DISTINCT site_id FROM samples), (SELECT unnest(['radius_mean', 'texture_mean', 'perimeter_mean', 'area_mean', 'smoothness_mean', 'compactness_mean', 'concavity_mean', 'concave_points_mean', 'symmetry_mean', 'fractal_dimension_mean', 'radius_se', 'texture_se', 'perimeter_se', 'area_se', 'smoothness_se', 'compactness_se', 'concavity_se', 'concave_points_se', 'symmetry_se', 'fractal_dimension_se']) AS measure)
), points AS (
    SELECT measure, x, count(*) AS n FROM finite GROUP BY ALL
), own AS (
    SELECT site_id, measure, x, count(*) AS n FROM finite GROUP BY ALL
), running AS (
    SELECT s.site_id, p.measure,
        sum(coalesce(o.n, 0)) OVER w AS site_n, sum(p.n) OVER w AS all_n,
        sum(coalesce(o.n, 0)) OVER t AS n_site, sum(p.n) OVER t AS n_all
    FROM sites s JOIN points p USING (measure) LEFT JOIN own o ON o.site_id = s.site_id AND o.measure = p.measure AND o.x = p.x
    WINDOW w AS (PARTITION BY s.site_id, p.measure ORDER BY p.x ROWS UNBOUNDED PRECEDING), t AS (PARTITION BY s.site_id, p.measure)
)
SELECT site_id, measure, CAST(coalesce(max(n_site), 0) AS BIGINT) AS n_site, CAST(coalesce(max(n_all - n_site), 0) AS BIGINT) AS n_other,
    max(CASE WHEN n_site > 0 AND n_all > n_site THEN abs(site_n / n_site - (all_n - site_n) / (n_all - n_site)) END) AS shift
FROM sites LEFT JOIN running USING (site_id, measure)
GROUP BY ALL
