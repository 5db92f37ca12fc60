SELECT entity, company AS corp, company || id AS object_id, extracted_at, name, active, acct_num,
       account_type, company || parent_ref.value AS parent_id,
       company || income_account_ref.value AS income_account_id,
       company || expense_account_ref.value AS expense_account_id, due_days
FROM current_objects
WHERE entity IN ('Account', 'Item', 'Class', 'Farm', 'Customer', 'Vendor', 'Term', 'Department')
