-- Delivered files whose content repeats a file with a smaller name.
WITH content AS (
  SELECT file_name, COUNT(*) AS lines, string_agg(line, chr(10) ORDER BY line_no) AS body
  FROM stay_event_lines GROUP BY file_name
), firsts AS (
  SELECT lines, body, MIN(file_name) AS same_as FROM content GROUP BY lines, body
)
SELECT c.file_name, f.same_as, c.lines
FROM content c JOIN firsts f ON c.lines = f.lines AND c.body = f.body
WHERE c.file_name <> f.same_as
