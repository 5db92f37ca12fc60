SELECT company AS corp, company || link.txn_id AS txn_id, entity, company || id AS transaction_id,
       company || account AS acc_id, count(DISTINCT account) OVER linked AS n_accounts,
       n_accounts > 1 OR (n_accounts = 1 AND account IS NULL) AS is_lossy
FROM (SELECT *, unnest(linked_txn) AS link FROM fact_lines)
WHERE link.txn_id IS NOT NULL
WINDOW linked AS (PARTITION BY company, link.txn_id)
QUALIFY row_number() OVER (linked ORDER BY entity, id, line_pos) = 1
