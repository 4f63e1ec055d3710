SELECT * FROM seguimiento
QUALIFY row_number() OVER (PARTITION BY idsgto ORDER BY updated_at DESC) = 1
