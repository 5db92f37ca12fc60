-- The posting lines of current fact documents, with their unprefixed account.
SELECT l.*,
       CASE WHEN l.entity IN ('Invoice', 'SalesReceipt') THEN i.income_account_ref.value
            WHEN l.entity = 'Bill' AND l.part.detail.item_ref.value IS NOT NULL
                THEN i.expense_account_ref.value
            ELSE l.part.detail.account_ref.value END AS account
FROM (SELECT * EXCLUDE (line), unnest(line) AS part, generate_subscripts(line, 1) - 1 AS line_pos
      FROM current_documents) l
LEFT JOIN current_objects i
    ON i.entity = 'Item' AND i.company = l.company AND i.id = l.part.detail.item_ref.value
WHERE l.entity IN ('Invoice', 'SalesReceipt', 'Bill', 'Purchase', 'JournalEntry', 'VendorCredit',
                   'Deposit', 'CreditMemo')
  AND l.part.id IS NOT NULL
  AND coalesce(l.part.detail_type, '') NOT IN ('DescriptionOnly', 'SubTotalLineDetail')
