SELECT * FROM empresa
QUALIFY row_number() OVER (PARTITION BY idempresa ORDER BY updated_at DESC) = 1
