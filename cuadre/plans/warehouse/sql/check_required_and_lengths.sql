-- uses: view_purchases, view_bank_payments, dim_staff
SELECT table_name, split_part(rule, ' ', 1) AS column_name, split_part(rule, ' ', 2) AS problem,
       count(*) AS bad_rows
FROM (
    SELECT 'dim_company' AS table_name, unnest([
        if(razon_social IS NULL, 'razon_social missing', NULL),
        if(length(razon_social) > 200, 'razon_social too_long', NULL),
        if(nit IS NULL, 'nit missing', NULL),
        if(length(direccion_fiscal) > 150, 'direccion_fiscal too_long', NULL),
        if(length(actividad_economica) > 255, 'actividad_economica too_long', NULL),
        if(length(mes_cierre) > 45, 'mes_cierre too_long', NULL)]) AS rule
    FROM dim_company
    UNION ALL SELECT 'dim_supplier', 'razon_social too_long'
    FROM suppliers_without_key WHERE length(razon_social) > 200
    UNION ALL SELECT 'dim_account', unnest([
        if(length(codigo_cuenta) > 30, 'codigo_cuenta too_long', NULL),
        if(length(descripcion) > 250, 'descripcion too_long', NULL)])
    FROM dim_account
    UNION ALL SELECT 'dim_bank', unnest([
        if(nombre IS NULL, 'nombre missing', NULL),
        if(length(nombre) > 200, 'nombre too_long', NULL),
        if(length(sigla) > 20, 'sigla too_long', NULL),
        if(length(nit) > 20, 'nit too_long', NULL)])
    FROM dim_bank
    UNION ALL SELECT 'dim_staff', unnest([
        if(nombre_completo IS NULL, 'nombre_completo missing', NULL),
        if(length(nombre_completo) > 200, 'nombre_completo too_long', NULL),
        if(length(ci) > 45, 'ci too_long', NULL),
        if(length(cargo) > 100, 'cargo too_long', NULL),
        if(length(area) > 100, 'area too_long', NULL),
        if(length(relacion_laboral) > 50, 'relacion_laboral too_long', NULL),
        if(length(nacionalidad) > 50, 'nacionalidad too_long', NULL)])
    FROM dim_staff
    UNION ALL SELECT 'fact_purchases', unnest([
        if(id_fecha IS NULL, 'id_fecha missing', NULL),
        if(id_empresa IS NULL, 'id_empresa missing', NULL),
        if(total_factura IS NULL, 'total_factura missing', NULL),
        if(importe_neto IS NULL, 'importe_neto missing', NULL),
        if(credito_fiscal IS NULL, 'credito_fiscal missing', NULL)])
    FROM purchase_facts_with_supplier
    UNION ALL SELECT 'fact_bank_payments', unnest([
        if(id_fecha IS NULL, 'id_fecha missing', NULL),
        if(id_empresa IS NULL, 'id_empresa missing', NULL),
        if(length(tipo_transaccion) > 10, 'tipo_transaccion too_long', NULL),
        if(length(forma_pago) > 10, 'forma_pago too_long', NULL)])
    FROM fact_bank_payments
)
WHERE rule IS NOT NULL
GROUP BY ALL
