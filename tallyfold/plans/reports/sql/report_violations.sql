SELECT file_id, node_path, error
FROM report_faults JOIN report_headers USING (report)
WHERE file_id IS NOT NULL
