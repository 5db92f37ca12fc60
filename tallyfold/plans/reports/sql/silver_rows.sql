-- The distinct postings of the planned files.
SELECT DISTINCT dataset, company AS corp, acc_id, acc_full, record, day, value,
       fiscal_year_of(day) AS fiscal_year
FROM report_leaves SEMI JOIN planned_slices USING (company, dataset, period_start)
WHERE file_id IS NOT NULL
