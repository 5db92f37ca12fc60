-- The files and pulls without any fault.
SELECT * EXCLUDE (payload, body),
       len(names) + 1 - list_position(list_reverse(names), 'amount') AS amount_at
FROM report_headers ANTI JOIN report_faults USING (report)
