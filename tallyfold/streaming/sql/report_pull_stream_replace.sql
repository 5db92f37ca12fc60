SELECT p.company, p.dataset, p.period_start, p.pull_id, p.fetched_at, count(node_path) AS n_rows,
       count(DISTINCT acc_id) AS n_accounts, total(value) AS amount
FROM newest_pulls p LEFT JOIN report_leaves USING (report)
GROUP BY ALL
