-- The readable pages of window pulls: whether each is used, and whether its pull is complete.
WITH listing AS (
    SELECT *, coalesce(body -> 'QueryResponse' -> entity -> '$[*]', []) AS listed,
           len([item FOR item IN listed IF json_type(item) = 'OBJECT']) < max_results AS is_short,
           page_no >= 1 AND 1 = row_number() OVER (
               PARTITION BY company, entity, window_start, window_end, pulled_at, page_no
               ORDER BY fetched_at DESC, page_id DESC) AS is_used
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM window_pages)
    WHERE http_status = 200 AND json_type(body, '$.QueryResponse') = 'OBJECT'
)
SELECT * EXCLUDE (payload, body),
       count(*) FILTER (is_used) OVER pull = max(page_no) FILTER (is_used) OVER pull
       AND arg_max(is_short, page_no) FILTER (is_used) OVER pull AS is_complete
FROM listing
WINDOW pull AS (PARTITION BY company, entity, window_start, window_end, pulled_at)
