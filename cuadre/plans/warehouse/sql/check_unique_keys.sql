SELECT source, min(spelling) AS key_value, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'compra' AS source, idcompra::TEXT AS spelling, to_json(t) AS whole_row FROM compra t
    UNION ALL SELECT 'bancarizacion_detalle', iddetalle, to_json(t) FROM bancarizacion_detalle t
    UNION ALL SELECT 'seguimiento', idsgto, to_json(t) FROM seguimiento t
    UNION ALL SELECT 'empresa', idempresa, to_json(t) FROM empresa t
    UNION ALL SELECT 'ventaestandar', idventa, to_json(t) FROM ventaestandar t
    UNION ALL SELECT 'puntoventa', idpuntoventa, to_json(t) FROM puntoventa t
    UNION ALL SELECT 'persona', idpersona, to_json(t) FROM persona t
    UNION ALL SELECT 'cuenta', idcuenta, to_json(t) FROM cuenta t
    UNION ALL SELECT lista, codigo, to_json(t) FROM catalogo t WHERE lista = 'af_cuentas'
    UNION ALL SELECT lista, nit, to_json(t) FROM catalogo t WHERE lista = 'entidad'
)
WHERE spelling IS NOT NULL
GROUP BY source,
         CASE WHEN source = 'entidad'
              THEN strip_accents(replace(nfc_normalize(lower(rtrim(spelling, ' '))), 'ñ', 'N'))
              ELSE lower(spelling) END
HAVING count(*) > 1
