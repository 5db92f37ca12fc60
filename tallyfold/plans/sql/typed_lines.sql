-- Each ledger line once, with its day and value where they are valid.
SELECT *, fiscal_year_of(day) AS fiscal_year, month_of(day) AS year_month_key
FROM (SELECT DISTINCT *, valid_date(date) AS day, valid_amount(amount) AS value FROM ledger_lines)
