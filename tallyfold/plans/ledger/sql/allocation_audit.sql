WITH per_line AS (
    SELECT *, record_type = 'original' AS is_original, record_type = 'synthetic_split' AS is_split,
           record_type = 'synthetic_offset' AS is_offset,
           sum(amount) FILTER (NOT is_original) OVER (PARTITION BY line_id) AS excess
    FROM operation_allocation
)
SELECT corp, year_month_key, count(*) FILTER (is_original) AS n_original,
       count(*) FILTER (is_split) AS n_split, count(*) FILTER (is_offset) AS n_offset,
       total(if(is_original, amount, 0)) AS original_total,
       total(if(is_split, amount, 0)) AS split_total,
       total(if(is_offset, amount, 0)) AS offset_total,
       sum(if(is_offset, abs(amount), 0)) / nullif(sum(abs(amount)) FILTER (is_original), 0)
           AS inferred_share,
       count(DISTINCT line_id) FILTER (excess <> 0) AS n_unbalanced
FROM per_line GROUP BY ALL
