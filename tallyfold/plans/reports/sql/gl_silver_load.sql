SELECT corp, acc_id, acc_full, record['date'] AS date,
       record['transaction_type'] AS transaction_type,
       record['transaction_type_id'] AS transaction_type_id,
       record['name'] AS name, record['name_id'] AS name_id,
       record['memo_description'] AS memo_description, record['amount'] AS amount,
       record['balance'] AS balance,
       coalesce(array_to_string([cell.key || '=' || cell.value FOR cell IN map_entries(record)
           IF cell.key NOT IN ('date', 'transaction_type', 'transaction_type_id', 'name', 'name_id',
                               'memo_description', 'amount', 'balance')], '|'), '') AS other_cells,
       day AS date_parsed, day IS NOT NULL AS is_valid_date, fiscal_year
FROM silver_rows WHERE dataset = 'gl'
