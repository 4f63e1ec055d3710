SELECT * FROM bancarizacion_detalle
QUALIFY row_number() OVER (PARTITION BY iddetalle ORDER BY updated_at DESC) = 1
