SELECT company, entity, if(entity = 'Bill', vendor_ref.value, customer_ref.value) AS party_id,
       lower(trim(doc_number, ' ')) AS doc_key, count(*) AS n_documents, min(id) AS first_id,
       max(id) AS last_id, count(DISTINCT total_amt) AS n_totals, total(total_amt) AS amount
FROM current_documents
WHERE entity IN ('Bill', 'Invoice') AND party_id IS NOT NULL AND doc_key <> ''
GROUP BY ALL HAVING count(*) > 1
