WITH sums AS (
    SELECT company, entity, id, count(*) > count(DISTINCT part.id) AS has_repeats,
           any_value(total_amt) - total(part.amount) AS unexplained,
           total(if(part.detail.posting_type = 'Debit', part.amount, 0))
           - total(if(part.detail.posting_type = 'Credit', part.amount, 0)) AS imbalance
    FROM fact_lines GROUP BY ALL
)
SELECT company, entity, id, 'no_lines' AS problem, NULL::DECIMAL(28,2) AS difference
FROM current_documents ANTI JOIN sums USING (company, entity, id)
WHERE entity IN ('Invoice', 'SalesReceipt', 'Bill', 'Purchase', 'JournalEntry', 'VendorCredit',
                 'Deposit', 'CreditMemo')
UNION ALL
SELECT company, entity, id, 'repeated_line_id', NULL FROM sums WHERE has_repeats
UNION ALL
SELECT company, entity, id, 'unbalanced', imbalance
FROM sums WHERE entity = 'JournalEntry' AND imbalance <> 0
UNION ALL
SELECT company, entity, id, 'total_mismatch', unexplained
FROM sums WHERE entity <> 'JournalEntry' AND unexplained IS DISTINCT FROM 0
