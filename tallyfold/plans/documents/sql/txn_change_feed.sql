WITH versions AS (
    SELECT *, meta_data.last_updated_time AS valid_from,
           fiscal_year_of(valid_date(txn_date)) AS fiscal_year
    FROM txn_documents
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY company, entity, id, valid_from)
)
SELECT company, entity, id, (row_number() OVER history)::INT AS version_no,
       if(version_no = 1, 'insert', 'update') AS change, valid_from,
       lead(valid_from) OVER history AS valid_to, delivery_id, total_amt,
       coalesce(total_amt, 0)::DECIMAL(27,2) - coalesce(lag(total_amt) OVER history, 0)
           AS amount_delta,
       fiscal_year, lag(fiscal_year) OVER history AS previous_fiscal_year
FROM versions
WINDOW history AS (PARTITION BY company, entity, id ORDER BY valid_from NULLS FIRST)
