SELECT idempresa, CAST(row_number() OVER versions AS INT) AS version,
       razonsocial, nit, direccionfiscal,
       updated_at AS valid_from, lead(updated_at) OVER versions AS valid_to
FROM (
    SELECT *, json_array(razonsocial, nit, direccionfiscal) AS details FROM empresa
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY idempresa ORDER BY updated_at)
)
WINDOW versions AS (PARTITION BY idempresa ORDER BY updated_at)
