-- history_file_report: expected result as DuckDB SQL over views named after the tables.
WITH hist_f AS (
  SELECT log_file, line AS line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body,
    list_filter(regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[,]+'), lambda x: x <> '') AS tk
  FROM history_lines
),
hist_t AS (
  SELECT log_file, line, body, len(tk) AS n,
    CASE WHEN regexp_full_match(tk[1], '[+-]?[0-9]+') THEN TRY_CAST(tk[1] AS INTEGER) END AS u,
    CASE WHEN regexp_full_match(tk[2], '[+-]?[0-9]+') THEN TRY_CAST(tk[2] AS INTEGER) END AS i,
    CASE WHEN regexp_full_match(tk[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') AND isfinite(TRY_CAST(regexp_replace(tk[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(tk[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(tk[4], '[+-]?[0-9]+') THEN TRY_CAST(tk[4] AS BIGINT) END AS t
  FROM hist_f
),
hist AS (
  SELECT log_file, line, body, u AS user_id, i AS item_id, r AS rating, t AS ts,
    CASE WHEN line IS NULL THEN 'null line' WHEN body = '' THEN 'blank line'
         WHEN n < 3 THEN 'too few fields' WHEN u IS NULL THEN 'bad user_id'
         WHEN i IS NULL THEN 'bad item_id' WHEN r IS NULL THEN 'bad rating' END AS reason
  FROM hist_t
),
per_line AS (SELECT log_file, line, count(*) AS c FROM history_lines GROUP BY log_file, line)
SELECT h.log_file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
  count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
  count(*) FILTER (WHERE coalesce(body, '') = '') AS n_blank,
  (SELECT sum(c - 1) FROM per_line p WHERE p.log_file = h.log_file) AS n_repeated,
  min(ts) FILTER (WHERE reason IS NULL) AS first_ts, max(ts) FILTER (WHERE reason IS NULL) AS last_ts
FROM hist h GROUP BY h.log_file
