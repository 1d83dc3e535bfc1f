-- The 20 rows with the smallest ids.
SELECT * FROM tumor_samples ORDER BY id LIMIT 20
