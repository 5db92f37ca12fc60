WITH weights AS (
    SELECT company, entity, id, company || account AS acc_id,
           (sum(part.amount) * 100)::HUGEINT AS weight
    FROM fact_lines WHERE part.amount > 0 GROUP BY ALL
), parts AS (
    SELECT *, (abs(amount)::DECIMAL(28,2) * 100)::HUGEINT AS cents,
           cents * coalesce(weight, 1) AS product, sum(coalesce(weight, 1)) OVER line AS all_weight
    FROM settlements LEFT JOIN weights USING (company, entity, id)
    WINDOW line AS (PARTITION BY delivery_id, line_no)
), shares AS (
    SELECT *, product // all_weight + (
        row_number() OVER (line ORDER BY product % all_weight DESC, acc_id NULLS FIRST)
        <= cents - sum(product // all_weight) OVER line)::INT AS share
    FROM parts WINDOW line AS (PARTITION BY delivery_id, line_no)
)
SELECT company AS corp, date_trunc('week', paid_on)::DATE AS week_start,
       if(entity = 'Invoice', 'in', 'out') AS direction, acc_id,
       total(sign(amount) * share::DECIMAL(26,0) * 0.01) AS amount
FROM shares GROUP BY ALL
