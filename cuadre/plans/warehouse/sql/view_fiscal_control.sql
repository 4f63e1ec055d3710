-- uses: fact_fiscal_control, purchase_facts_with_supplier, dim_calendar, dim_company, dim_staff
SELECT fecha, anio, nombre_mes, razon_social AS empresa,
       coalesce(actividad_economica, 'General') AS actividad_economica,
       coalesce(nombre_completo, 'Sin Asignar') AS responsable,
       CAST(COLUMNS('^(total|monto|saldo)_.*') AS DECIMAL(21, 5)) AS '\0',
       estado_registro
FROM (
    SELECT * EXCLUDE (id_registro_oltp) REPLACE (0 AS total_compras)
             RENAME (monto_total AS total_impuestos_apagar)
    FROM fact_fiscal_control
    UNION ALL
    SELECT id_fecha, id_empresa, NULL,
           0, total_factura, credito_fiscal, 0, 0, 0, 0, total_factura, 'VALIDO'
    FROM purchase_facts_with_supplier
)
LEFT JOIN dim_calendar USING (id_fecha)
LEFT JOIN dim_company USING (id_empresa)
LEFT JOIN dim_staff USING (id_personal)
