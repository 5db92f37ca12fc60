-- The latest version of each document.
SELECT *, valid_date(txn_date) AS day
FROM txn_documents
QUALIFY row_number() OVER (
    PARTITION BY company, entity, id
    ORDER BY meta_data.last_updated_time DESC NULLS LAST, delivery_id DESC) = 1
