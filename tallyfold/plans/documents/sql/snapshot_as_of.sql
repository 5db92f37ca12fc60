SELECT DISTINCT company, entity, id, extracted_at, name, active, parent_ref.value AS parent_id
FROM dimension_snapshots WHERE utc_day(extracted_at) <= DATE '2026-02-14'
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY company, entity)
