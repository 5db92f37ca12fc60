SELECT file_id, node_path, len(path)::INT AS depth, verdict AS node_type, acc_id, acc_full,
       array_to_string(categories, ' > ') AS category_path
FROM visited_nodes JOIN sound_reports USING (report)
WHERE file_id IS NOT NULL
