-- with: staged_flat
SELECT * EXCLUDE (context, properties)
FROM staged_flat
