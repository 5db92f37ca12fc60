SELECT company AS corp, company || id AS payment_id,
       if(len(line) > 0, line_no - 1, NULL)::INT AS line_pos,
       day AS paid_on, fiscal_year_of(day) AS fiscal_year,
       company || customer_ref.value AS customer_id, company || vendor_ref.value AS vendor_id,
       company || line[line_no].detail.txn_ref.value AS settles_id,
       line[line_no].amount AS amount, total_amt
FROM (SELECT *, unnest(generate_series(1, greatest(len(line), 1))) AS line_no
      FROM current_documents WHERE entity = 'Payment')
