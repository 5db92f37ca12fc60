WITH lines AS (
    SELECT *, valid_date(txn_date) AS day,
           entity IN ('Invoice', 'SalesReceipt', 'CreditMemo') AS is_sale,
           if(is_sale, customer_id, vendor_id) AS party_id,
           if(entity IN ('CreditMemo', 'VendorCredit'), -amount, amount) AS signed
    FROM transaction_facts_load WHERE entity NOT IN ('JournalEntry', 'Deposit')
)
SELECT l.corp, month_of(day) AS year_month_key, if(is_sale, 'sales', 'spend') AS side,
       party_id, item_id, acc_id, fiscal_year_of(day) AS fiscal_year,
       p.name AS party_name, i.name AS item_name, a.name AS account_name, a.account_type,
       count(*) AS n_lines, total(signed) AS amount
FROM lines l
LEFT JOIN dimension_tables_load p
    ON p.corp = l.corp AND p.object_id = party_id AND p.entity = if(is_sale, 'Customer', 'Vendor')
LEFT JOIN dimension_tables_load i ON i.corp = l.corp AND i.object_id = item_id AND i.entity = 'Item'
LEFT JOIN dimension_tables_load a
    ON a.corp = l.corp AND a.object_id = acc_id AND a.entity = 'Account'
WHERE day IS NOT NULL AND signed IS NOT NULL
GROUP BY ALL
