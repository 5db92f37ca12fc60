WITH lists AS (
    SELECT r.report, s.* EXCLUDE (company)
    FROM sound_reports r JOIN column_synonyms s ON s.company IS NULL OR s.company = r.company
    QUALIFY s.company IS NOT NULL OR count(s.company) OVER (PARTITION BY report, concept) = 0
), chosen AS (
    SELECT report, node_path, concept, column_name, cell_id,
           CASE column_name WHEN 'corp' THEN l.company WHEN 'acc_id' THEN l.acc_id
                            WHEN 'acc_full' THEN l.acc_full ELSE cell_value END AS shown
    FROM leaf_cells JOIN lists USING (report, column_name)
    JOIN report_leaves l USING (report, node_path)
    WHERE shown <> ''
    QUALIFY row_number() OVER (PARTITION BY report, node_path, concept
                               ORDER BY priority NULLS LAST, synonym_id) = 1
)
SELECT file_id, node_path, company AS corp,
       d.shown AS doc_number, d.column_name AS doc_number_column,
       l.shown AS location, l.cell_id AS location_id, l.column_name AS location_column,
       c.shown AS class, c.cell_id AS class_id, c.column_name AS class_column
FROM report_leaves
LEFT JOIN (FROM chosen WHERE concept = 'doc_number') d USING (report, node_path)
LEFT JOIN (FROM chosen WHERE concept = 'location') l USING (report, node_path)
LEFT JOIN (FROM chosen WHERE concept = 'class') c USING (report, node_path)
WHERE file_id IS NOT NULL
