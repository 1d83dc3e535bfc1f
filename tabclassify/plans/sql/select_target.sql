-- Id and class column as stored, every row.
SELECT id, diagnosis FROM tumor_samples
