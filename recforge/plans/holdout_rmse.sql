-- holdout_rmse: expected result as DuckDB SQL over views named after the tables.
WITH strict_f AS (
  SELECT line_no, line, string_split(regexp_replace(line, '(::)+$', ''), '::') AS f FROM rating_lines
),
strict_t AS (
  SELECT line_no, line, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS u,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS i,
    CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') AND isfinite(TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS t
  FROM strict_f
),
strict AS (
  SELECT line_no, line, u AS user_id, i AS item_id, r AS rating, t AS ts,
    CASE WHEN line IS NULL THEN 'null line' WHEN line = '' THEN 'blank line'
         WHEN n < 4 THEN 'too few fields' WHEN n > 4 THEN 'too many fields'
         WHEN u IS NULL THEN 'bad user_id' WHEN i IS NULL THEN 'bad item_id'
         WHEN r IS NULL THEN 'bad rating' WHEN t IS NULL THEN 'bad ts' END AS reason
  FROM strict_t
),
test AS (SELECT * FROM strict WHERE reason IS NULL AND NOT (CAST('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80)),
s AS (
  SELECT t.rating, CASE WHEN uv.features IS NULL OR iv.features IS NULL THEN NULL ELSE CASE WHEN len(uv.features) = len(iv.features) AND NOT list_contains(list_transform(uv.features, lambda x: x IS NULL), true) AND NOT list_contains(list_transform(iv.features, lambda x: x IS NULL), true) THEN list_sum(list_transform(list_zip(uv.features, iv.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) END END AS prediction
  FROM test t LEFT JOIN user_vectors uv ON t.user_id = uv.user_id LEFT JOIN item_vectors iv ON t.item_id = iv.item_id
)
SELECT count(*) AS n_test, count(prediction) AS n_scored, count(*) - count(prediction) AS n_cold,
  sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM s
