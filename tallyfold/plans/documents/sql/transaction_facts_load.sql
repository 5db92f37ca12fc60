SELECT entity, company AS corp,
       entity[1] || '-' || company || id || '-' || part.id AS transaction_id,
       company || id AS transaction_id_partial,
       company || '-' || doc_number AS doc_number, txn_date,
       company || part.detail.item_ref.value AS item_id,
       company || part.detail.class_ref.value AS class_id, company || account AS acc_id,
       company || coalesce(if(party.type = 'Vendor', party.value, NULL), vendor_ref.value)
           AS vendor_id,
       company || coalesce(if(party.type = 'Customer', party.value, NULL), customer_ref.value)
           AS customer_id,
       company || if(party.type = 'Employee', party.value, NULL) AS employee_id,
       part.amount, part.description
FROM (SELECT *, part.detail.entity AS party FROM fact_lines)
