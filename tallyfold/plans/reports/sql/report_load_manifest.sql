SELECT company, dataset, period_start,
       company || '/' || year(period_start) || '_' || month(period_start) || '.json' AS path,
       CASE WHEN report IS NULL THEN 'missing' WHEN body IS NULL THEN 'invalid_json'
            WHEN names IS NULL THEN 'no_header' WHEN n_rows IS NULL THEN 'bad_structure'
            WHEN n_rows = 0 THEN 'empty' ELSE 'loaded' END AS status,
       n_rows IS NOT NULL AS success, n_rows
FROM planned_slices
LEFT JOIN (FROM report_headers WHERE file_id IS NOT NULL) USING (company, dataset, period_start)
LEFT JOIN (SELECT report, count(node_path) AS n_rows
           FROM sound_reports LEFT JOIN report_leaves USING (report) GROUP BY report) USING (report)
