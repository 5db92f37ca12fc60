SELECT line_id, day AS date_parsed, value AS amount, txn_id, violations, violations = '' AS accepted
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(transaction_type_id, '\d{1,18}')
                THEN transaction_type_id::BIGINT END AS txn_id,
           concat_ws(',',
               CASE WHEN coalesce(acc_id, '') = '' THEN 'acc_id:missing' END,
               CASE WHEN coalesce(amount, '') = '' THEN 'amount:missing'
                    WHEN value IS NULL THEN 'amount:type' END,
               CASE WHEN coalesce(corp, '') = '' THEN 'corp:missing' END,
               CASE WHEN coalesce(date, '') = '' THEN 'date:missing'
                    WHEN day IS NULL THEN 'date:type' END,
               CASE WHEN transaction_type_id <> '' AND txn_id IS NULL
                    THEN 'transaction_type_id:type' END) AS violations
    FROM typed_lines)
