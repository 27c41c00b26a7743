-- message_payload: expected result as DuckDB SQL over views named after the tables.
SELECT topic_partition, msg_offset, msg_value AS payload FROM rating_messages
