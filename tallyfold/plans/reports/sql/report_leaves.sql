-- One row per posting of a sound report, with its non-null silver columns as a sorted map.
WITH fields AS (
    SELECT report, node_path, column_name AS key, cell_value AS value FROM leaf_cells
    UNION ALL
    SELECT report, node_path, column_name || '_id', cell_id
    FROM leaf_cells JOIN sound_reports USING (report)
    WHERE column_name NOT IN ('date', 'num', '#', 'memo_description', 'amount', 'balance')
      AND NOT ends_with(column_name, '_id') AND NOT list_contains(names, column_name || '_id')
), records AS (
    SELECT report, node_path,
           map_from_entries(coalesce(list({'key': key, 'value': value} ORDER BY key) FILTER (
               value IS NOT NULL AND key NOT IN ('corp', 'acc_id', 'acc_full')), [])) AS record
    FROM fields GROUP BY report, node_path
)
SELECT report, file_id, pull_id, company, dataset, period_start, path, node_path, acc_id, acc_full,
       record, valid_date(record['date']) AS day, valid_amount(record['amount']) AS value,
       valid_amount(record['balance']) AS balance
FROM records JOIN visited_nodes USING (report, node_path) JOIN sound_reports USING (report)
