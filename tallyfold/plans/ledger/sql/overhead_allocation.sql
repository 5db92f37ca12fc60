WITH lines AS (
    SELECT line_id, corp, date_trunc('quarter', day)::DATE AS quarter_start, location, value,
           acc_number
    FROM posted_lines JOIN account_classify USING (line_id)
), weights AS (
    SELECT corp, quarter_start, location AS target, (sum(value) * 100)::HUGEINT AS weight
    FROM lines WHERE location <> '' AND value > 0 AND acc_number BETWEEN 400000 AND 499999
    GROUP BY ALL
), parts AS (
    SELECT *, (abs(value)::DECIMAL(28,2) * 100)::HUGEINT AS cents, cents * weight AS product,
           sum(weight) OVER (PARTITION BY line_id) AS all_weight
    FROM lines JOIN weights USING (corp, quarter_start) WHERE coalesce(location, '') = ''
), shares AS (
    SELECT *, product // all_weight + (
        row_number() OVER (line ORDER BY product % all_weight DESC, target)
        <= cents - sum(product // all_weight) OVER line)::INT AS share
    FROM parts WINDOW line AS (PARTITION BY line_id)
)
SELECT line_id, 'synthetic_split' AS record_type, target AS location, corp, quarter_start,
       (sign(value) * share::DECIMAL(26,0) * 0.01)::DECIMAL(18,2) AS amount
FROM shares
UNION ALL
SELECT DISTINCT line_id, 'synthetic_offset', NULL, corp, quarter_start, -value FROM shares
