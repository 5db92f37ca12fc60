SELECT file_id, node_path, column_name, acc_id, cell_value, cell_id
FROM leaf_cells JOIN sound_reports USING (report)
WHERE file_id IS NOT NULL
