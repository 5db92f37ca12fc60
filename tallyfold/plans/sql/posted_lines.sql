-- The ledger lines with a valid date and amount.
SELECT * FROM typed_lines WHERE day IS NOT NULL AND value IS NOT NULL
