SELECT table_name, unnest(json_keys(nulls)) AS column_name,
       CAST(generate_subscripts(json_keys(nulls), 1) AS INT) AS ordinal, row_count,
       CAST(unnest(json_extract(nulls, '$.*')) AS BIGINT) AS null_count
FROM (
    SELECT 'compra' AS table_name, (SELECT count(*) FROM compra) AS row_count, to_json(t) AS nulls
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM compra) t
    UNION ALL
    SELECT 'bancarizacion_detalle', (SELECT count(*) FROM bancarizacion_detalle), to_json(t)
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM bancarizacion_detalle) t
    UNION ALL
    SELECT 'seguimiento', (SELECT count(*) FROM seguimiento), to_json(t)
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM seguimiento) t
    UNION ALL
    SELECT 'empresa', (SELECT count(*) FROM empresa), to_json(t)
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM empresa) t
    UNION ALL
    SELECT 'persona', (SELECT count(*) FROM persona), to_json(t)
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM persona) t
)
