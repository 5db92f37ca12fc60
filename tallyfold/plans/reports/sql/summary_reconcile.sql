WITH accounts AS (
    SELECT report, file_id, node_path, acc_id,
           (node -> '$.Summary.ColData[*]')[amount_at] ->> 'value' AS printed
    FROM visited_nodes JOIN sound_reports USING (report)
    WHERE file_id IS NOT NULL AND verdict = 'Account'
), sums AS (
    SELECT a.file_id, a.node_path, a.acc_id, count(l.node_path) AS n_leaves,
           total(l.value) AS computed, valid_amount(a.printed) AS reported
    FROM accounts a
    LEFT JOIN report_leaves l
        ON l.report = a.report AND starts_with(l.node_path, a.node_path || '.')
    GROUP BY a.file_id, a.node_path, a.acc_id, a.printed
)
SELECT *, (reported - computed)::DECIMAL(28,2) AS difference,
       CASE WHEN reported IS NULL THEN 'no_total' WHEN reported = computed THEN 'match'
            ELSE 'mismatch' END AS status
FROM sums
