WITH RECURSIVE below AS (
    SELECT file_id, node_path, company, verdict AS node_type, amount_at, node
    FROM visited_nodes JOIN sound_reports USING (report)
    WHERE file_id IS NOT NULL AND verdict IN ('Summary Only', 'Category End', 'Unspecified Account')
    UNION ALL
    SELECT file_id, node_path, company, node_type, amount_at, unnest(node -> '$.Rows.Row[*]')
    FROM below WHERE (node ->> 'type') IS DISTINCT FROM 'Data'
)
SELECT file_id, node_path, company, node_type, count(*) FILTER (is_data) AS n_data,
       total(if(is_data, value, 0)) AS amount
FROM (SELECT *, (node ->> 'type') = 'Data' AS is_data,
             (node -> '$.ColData[*]')[amount_at] ->> 'value' AS text, valid_amount(text) AS value
      FROM below)
GROUP BY ALL
