SELECT delivery_id, company, entity, id, doc_number, txn_date, total_amt, private_note,
       meta_data.create_time AS meta_data_create_time,
       meta_data.last_updated_time AS meta_data_last_updated_time,
       vendor_ref.value AS vendor_ref_value, customer_ref.value AS customer_ref_value,
       farm_ref.value AS farm_ref_value, len(line)::INT AS n_lines, len(linked_txn)::INT AS n_links
FROM txn_documents
