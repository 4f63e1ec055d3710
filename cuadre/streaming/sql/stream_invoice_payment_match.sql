-- uses: decoded_messages
SELECT DISTINCT particion, posicion, iddetalle, idcompra, totalFact
FROM decoded_messages m
LEFT JOIN bancarizacion_detalle p
    ON lower(tipo_transaccion) = 'compra' AND nit_contraparte = nitProv AND p.numfact = m.numfact
    AND fecha BETWEEN enviado - INTERVAL 60 DAY AND enviado + INTERVAL 60 DAY
WHERE totalFact >= 50000
