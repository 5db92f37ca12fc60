SELECT company, entity, id, delivery_id, meta_data.last_updated_time AS last_updated, doc_number,
       txn_date, total_amt, coalesce(len(line), 0)::INT AS n_lines,
       fiscal_year_of(day) AS fiscal_year
FROM current_documents
