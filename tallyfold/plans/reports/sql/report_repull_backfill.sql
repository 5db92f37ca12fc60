WITH in_force AS (
    SELECT CASE WHEN f.file_id IS NULL OR p.fetched_at > f.fetched_at THEN p.report
                ELSE 'file ' || f.file_id END AS report
    FROM planned_slices
    LEFT JOIN report_files f USING (company, dataset, period_start)
    LEFT JOIN newest_pulls p USING (company, dataset, period_start)
    WHERE dataset = 'pl'
), both_states AS (
    SELECT corp, acc_id, acc_full, record, fiscal_year, value, false AS is_after
    FROM silver_rows WHERE dataset = 'pl'
    UNION
    SELECT company, acc_id, acc_full, record, fiscal_year_of(day), value, true
    FROM report_leaves JOIN in_force USING (report)
)
SELECT corp, fiscal_year,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       total(if(is_after, 0, value)) AS amount_before, total(if(is_after, value, 0)) AS amount_after
FROM both_states WHERE fiscal_year IN (2025, 2026)
GROUP BY ALL
