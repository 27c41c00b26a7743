-- audience_coverage: expected result as DuckDB SQL over views named after the tables.
SELECT a.list_name, count(*) AS n_entries, count(*) FILTER (WHERE a.user_id IS NULL) AS n_null,
  count(DISTINCT a.user_id) AS n_users, count(DISTINCT a.user_id) FILTER (WHERE v.user_id IS NOT NULL) AS n_known,
  count(DISTINCT a.user_id) - count(DISTINCT a.user_id) FILTER (WHERE v.user_id IS NOT NULL) AS n_unknown
FROM audience a LEFT JOIN user_vectors v ON a.user_id = v.user_id GROUP BY a.list_name
