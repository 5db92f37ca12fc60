WITH reported AS (
    SELECT corp, record['transaction_type_id'] AS txn_id, total(value) AS report_amount
    FROM silver_rows
    WHERE dataset = 'pl' AND fiscal_year IN (2025, 2026) AND txn_id IS NOT NULL
      AND record['transaction_type'] IS DISTINCT FROM 'Journal Entry'
    GROUP BY ALL
), documented AS (
    SELECT company AS corp, id AS txn_id, total(part.amount * sign) AS document_amount
    FROM (SELECT *, if(entity IN ('Bill', 'Purchase', 'CreditMemo'), -1, 1) AS sign FROM fact_lines)
    JOIN companies USING (company)
    WHERE connected AND entity <> 'JournalEntry' AND fiscal_year_of(day) IN (2025, 2026)
    GROUP BY ALL
)
SELECT *, CASE WHEN document_amount IS NULL THEN 'report_only'
               WHEN report_amount IS NULL THEN 'document_only'
               WHEN report_amount = document_amount THEN 'match' ELSE 'mismatch' END AS status
FROM reported FULL JOIN documented USING (corp, txn_id)
