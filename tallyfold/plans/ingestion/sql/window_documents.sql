-- The documents of readable window pages.
SELECT *, json_text(raw -> 'Id') AS id
FROM (SELECT * EXCLUDE (listed), unnest(listed) AS raw, generate_subscripts(listed, 1) AS position
      FROM readable_window_pages)
WHERE json_type(raw) = 'OBJECT'
