WITH payments AS (
    SELECT company, entity, id, total(amount) AS settled
    FROM settlements WHERE paid_on <= DATE '2026-10-31' GROUP BY ALL
)
SELECT company, entity, id, total_amt, coalesce(settled, 0) AS paid,
       (total_amt - paid)::DECIMAL(28,2) AS open_amount,
       coalesce(valid_date(due_date), day) AS due_on,
       (DATE '2026-10-31' - due_on)::INT AS days_overdue,
       CASE WHEN days_overdue > 90 THEN 'over 90' WHEN days_overdue > 60 THEN '61-90'
            WHEN days_overdue > 30 THEN '31-60' WHEN days_overdue > 0 THEN '1-30'
            ELSE 'current' END AS bucket
FROM current_documents LEFT JOIN payments USING (company, entity, id)
WHERE entity IN ('Invoice', 'Bill') AND day <= DATE '2026-10-31' AND open_amount <> 0
