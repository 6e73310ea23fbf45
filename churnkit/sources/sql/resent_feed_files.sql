-- Delivered files equal, line for line, to a file of the same name from a smaller batch.
WITH files AS (
  SELECT batch_id, source_file, count(*) AS n_lines,
         string_agg(line_no || ':' || length(line) || ':' || line, chr(31) ORDER BY line_no) AS body
  FROM feed_lines GROUP BY batch_id, source_file)
SELECT f.batch_id, f.source_file, min(o.batch_id) AS original_batch_id
FROM files f JOIN files o
  ON o.source_file = f.source_file AND o.n_lines = f.n_lines AND o.body = f.body
 AND o.batch_id < f.batch_id
GROUP BY f.batch_id, f.source_file
