SELECT company AS corp, entity, company || id AS transaction_id, company || account AS acc_id,
       company || link.txn_id AS txn_id, link.txn_type
FROM (SELECT *, unnest(linked_txn) AS link FROM fact_lines)
