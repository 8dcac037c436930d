-- Each expected column against the actual column type, in Spark's type names.
WITH actual AS (
    SELECT table_name AS t, lower(column_name) AS c,
           CASE WHEN data_type = 'BIGINT' THEN 'bigint'
                WHEN data_type = 'INTEGER' THEN 'int'
                WHEN data_type = 'VARCHAR' THEN 'string'
                WHEN data_type = 'DATE' THEN 'date'
                WHEN data_type = 'DOUBLE' THEN 'double'
                WHEN data_type = 'BOOLEAN' THEN 'boolean'
                WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
                WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', ''))
                ELSE lower(data_type) END AS actual_type
    FROM information_schema.columns
)
SELECT s.table_name, s.column_name, s.expected_type, a.actual_type,
       CASE WHEN a.actual_type IS NULL THEN 'missing'
            WHEN starts_with(a.actual_type, s.expected_type) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM schema_specs s LEFT JOIN actual a ON a.t = s.table_name AND a.c = lower(s.column_name)
