SELECT * FROM compra
QUALIFY row_number() OVER (PARTITION BY idcompra ORDER BY updated_at DESC) = 1
