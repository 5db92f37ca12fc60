WITH lines AS (
    SELECT *, year_month_key || '_cattle_inventory' AS source
    FROM typed_lines
    JOIN (SELECT line_id, label, status FROM allocation_eligibility) USING (line_id)
), parts AS (
    SELECT *, (abs(value)::DECIMAL(28,2) * 100)::HUGEINT AS cents,
           cents * (inventory * 10000)::HUGEINT AS product,
           (total_inventory * 10000)::HUGEINT AS all_weight
    FROM lines JOIN allocation_weights USING (location, year_month_key) WHERE status = 'split'
), shares AS (
    SELECT *, product // all_weight + (
        row_number() OVER (line ORDER BY product % all_weight DESC, operation_mode)
        <= cents - sum(product // all_weight) OVER line)::INT AS share
    FROM parts WINDOW line AS (PARTITION BY line_id)
)
SELECT line_id, 'original' AS record_type, label AS operation_mode, corp, acc_id, location,
       year_month_key, NULL::DOUBLE AS perc, value AS amount, NULL AS source
FROM lines
UNION ALL
SELECT line_id, 'synthetic_split', operation_mode, corp, acc_id, location, year_month_key, perc,
       (sign(value) * share::DECIMAL(26,0) * 0.01)::DECIMAL(18,2), source
FROM shares
UNION ALL
SELECT line_id, 'synthetic_offset', NULL, corp, acc_id, location, year_month_key, -1, -value, source
FROM lines WHERE status = 'split'
