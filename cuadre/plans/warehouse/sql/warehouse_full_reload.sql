-- uses: view_purchases, view_bank_payments, view_fiscal_control
SELECT 'd_tiempo' AS name, count(*) AS row_count, CAST(NULL AS DECIMAL(31, 5)) AS amount
FROM dim_calendar
UNION ALL SELECT 'd_empresa', count(*), NULL FROM dim_company
UNION ALL SELECT 'd_proveedor', count(*), NULL FROM suppliers_without_key
UNION ALL SELECT 'd_cuenta_contable', count(*), NULL FROM dim_account
UNION ALL SELECT 'd_entidad_financiera', count(*), NULL FROM dim_bank
UNION ALL SELECT 'd_personal', count(*), NULL FROM dim_staff
UNION ALL SELECT 'fact_compras', count(*), coalesce(sum(total_factura), 0)::DECIMAL(31, 5)
          FROM purchase_facts_with_supplier
UNION ALL SELECT 'fact_bancarizacion', count(*), coalesce(sum(monto_percibido), 0)::DECIMAL(31, 5)
          FROM fact_bank_payments
UNION ALL SELECT 'fact_control_fiscal_ventas', count(*),
                 coalesce(sum(monto_total), 0)::DECIMAL(31, 5)
          FROM fact_fiscal_control
UNION ALL SELECT 'v_compras_fiscal', count(*), coalesce(sum(total_factura), 0)::DECIMAL(31, 5)
          FROM view_purchases
UNION ALL SELECT 'v_bancarizacion', count(*), coalesce(sum(monto_percibido), 0)::DECIMAL(31, 5)
          FROM view_bank_payments
UNION ALL SELECT 'v_control_fiscal', count(*),
                 coalesce(sum(total_impuestos_apagar), 0)::DECIMAL(31, 5)
          FROM view_fiscal_control
