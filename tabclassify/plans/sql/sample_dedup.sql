-- One row per sample id.
SELECT DISTINCT ON (id) * FROM tumor_samples
