-- export_factor_tables: expected result as DuckDB SQL over views named after the tables.
SELECT 'user' AS side, CAST(user_id AS INTEGER) AS id, features FROM user_vectors
UNION ALL SELECT 'item', CAST(item_id AS INTEGER), features FROM item_vectors
