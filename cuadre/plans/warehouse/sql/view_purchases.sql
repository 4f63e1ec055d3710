-- uses: purchase_facts_with_supplier, dim_calendar, dim_company, dim_account
SELECT id_fact_compra, fecha, anio, nombre_mes, company.razon_social AS empresa_cliente,
       nit_proveedor, fact.razon_social AS proveedor, codigo_cuenta,
       descripcion AS cuenta_contable, total_factura, importe_neto, credito_fiscal, descuentos
FROM purchase_facts_with_supplier fact
JOIN dim_calendar USING (id_fecha)
JOIN dim_company company USING (id_empresa)
LEFT JOIN dim_account USING (id_cuenta)
