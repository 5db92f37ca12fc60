WITH items AS (SELECT DISTINCT * FROM dimension_snapshots WHERE entity = 'Item'),
lines AS (
    SELECT company, entity, id, line_pos::INT AS line_pos, part.detail.item_ref.value AS item_id,
           account AS acc_id_now,
           (SELECT max(i.extracted_at) FROM items i
            WHERE i.company = f.company AND utc_day(i.extracted_at) <= f.day) AS snapshot_at
    FROM fact_lines f
    WHERE entity IN ('Invoice', 'SalesReceipt', 'Bill') AND day IS NOT NULL AND item_id IS NOT NULL
)
SELECT l.* EXCLUDE (acc_id_now),
       if(l.entity = 'Bill', i.expense_account_ref.value, i.income_account_ref.value)
           AS acc_id_then,
       acc_id_now, coalesce(acc_id_then <> acc_id_now, false) AS restated
FROM lines l
LEFT JOIN items i ON i.company = l.company AND i.id = l.item_id AND i.extracted_at = l.snapshot_at
