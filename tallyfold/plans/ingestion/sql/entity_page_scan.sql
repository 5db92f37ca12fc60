SELECT * EXCLUDE (window_start, raw)
FROM page_documents WHERE month_of(window_start) IN ('2026-11', '2026-12')
