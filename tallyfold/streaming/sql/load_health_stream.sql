SELECT source, dataset, utc_day(started_at) AS day, count(*) AS n_attempts,
       count(*) FILTER (status <> 'success') AS n_failed,
       count(*) FILTER (error = 'rate limited') AS n_rate_limited,
       coalesce(sum(row_count) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
       floor(max(epoch_us(loaded_at) - epoch_us(started_at)) / 1e6)::BIGINT AS max_seconds,
       n_failed >= 3 AND n_failed * 5 > n_attempts AS alert
FROM (SELECT DISTINCT * FROM load_log)
GROUP BY source, dataset, day
