-- One row per posting of a sound report and name in its header.
WITH cells AS (
    SELECT report, node_path, acc_id, unnest(names) AS column_name,
           generate_subscripts(names, 1) AS position, unnest(node -> '$.ColData[*]') AS cell
    FROM visited_nodes JOIN sound_reports USING (report)
    WHERE verdict = 'Data'
)
SELECT report, node_path, column_name, acc_id,
       last(CASE WHEN json_exists(cell, '$.value') THEN cell ->> 'value' ELSE '' END
            ORDER BY cell IS NOT NULL, position) AS cell_value,
       arg_max(cell ->> 'id', position) FILTER (is_filled(cell -> 'id')) AS cell_id
FROM cells
GROUP BY report, node_path, column_name, acc_id
