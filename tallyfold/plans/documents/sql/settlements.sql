-- The dated payment lines with an amount, keyed by the document that each settles.
SELECT company, if(customer_ref.value IS NULL, 'Bill', 'Invoice') AS entity,
       part.detail.txn_ref.value AS id, delivery_id, line_no, day AS paid_on, part.amount
FROM (SELECT *, unnest(line) AS part, generate_subscripts(line, 1) AS line_no
      FROM current_documents WHERE entity = 'Payment' AND day IS NOT NULL)
WHERE part.amount IS NOT NULL
