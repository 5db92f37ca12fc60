-- The objects in each company's latest snapshot of each dimension.
SELECT DISTINCT *
FROM dimension_snapshots
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY company, entity)
