-- uses: view_purchases, view_bank_payments, view_fiscal_control
SELECT table_name, column_name, count(known) AS row_count,
       count(known) - count(held) AS null_rows,
       count(held) FILTER (NOT known) AS orphan_rows,
       count(DISTINCT held) FILTER (NOT known) AS orphan_values
FROM (
    SELECT 'fact_compras', unnest(['id_fecha', 'id_empresa', 'id_proveedor', 'id_cuenta'])
    UNION ALL SELECT 'fact_bancarizacion', unnest(['id_fecha', 'id_empresa', 'id_entidad'])
    UNION ALL SELECT 'fact_control_fiscal_ventas', unnest(['id_fecha', 'id_empresa', 'id_personal'])
) declared (table_name, column_name)
LEFT JOIN (
    SELECT table_name, column_name, held, parent IS NOT NULL AS known
    FROM (
        SELECT 'fact_compras', unnest(['id_fecha', 'id_empresa', 'id_proveedor', 'id_cuenta']),
               unnest([id_fecha, id_empresa, nit_proveedor, id_cuenta])
        FROM purchase_facts_with_supplier
        UNION ALL
        SELECT 'fact_bancarizacion', unnest(['id_fecha', 'id_empresa', 'id_entidad']),
               unnest([id_fecha, id_empresa, id_entidad])
        FROM fact_bank_payments
        UNION ALL
        SELECT 'fact_control_fiscal_ventas', unnest(['id_fecha', 'id_empresa', 'id_personal']),
               unnest([id_fecha, id_empresa, id_personal])
        FROM fact_fiscal_control
    ) used (table_name, column_name, held)
    LEFT JOIN (
        SELECT 'id_fecha', id_fecha FROM dim_calendar
        UNION SELECT 'id_empresa', id_empresa FROM dim_company
        UNION SELECT 'id_proveedor', nit_proveedor FROM suppliers_without_key
        UNION SELECT 'id_cuenta', id_cuenta FROM dim_account
        UNION SELECT 'id_entidad', id_entidad FROM dim_bank
        UNION SELECT 'id_personal', id_personal FROM dim_staff
    ) parents (parent_column, parent) ON parent_column = column_name AND parent = held
) USING (table_name, column_name)
GROUP BY ALL
