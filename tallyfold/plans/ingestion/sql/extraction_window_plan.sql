WITH windowed AS (
    SELECT company, entity, id, 'transaction_date_window' AS extraction_mode, day, 100 AS page_size
    FROM current_documents WHERE entity IN ('Invoice', 'Bill', 'Payment')
    UNION ALL
    SELECT company, entity, id, 'updated_since_window', utc_day(meta_data.last_updated_time), 10
    FROM current_documents WHERE entity IN ('JournalEntry', 'Purchase', 'Deposit')
)
SELECT company, entity, id, extraction_mode, date_trunc('quarter', day)::DATE AS window_start,
       ((row_number() OVER (PARTITION BY company, entity, window_start ORDER BY id) - 1)
           // page_size + 1)::INT AS page_no
FROM windowed WHERE year(day) IN (2025, 2026)
UNION ALL
SELECT company, entity, id, 'full_snapshot', NULL, 1
FROM current_objects
WHERE entity IN ('Account', 'Customer', 'Vendor', 'Item', 'Class', 'Department')
