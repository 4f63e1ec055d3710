-- uses: view_purchases, view_bank_payments, view_fiscal_control
-- A computed key is stated by the natural key that it stands for.
SELECT 'd_tiempo' AS table_name, 'id_fecha' AS column_name, count(*) AS row_count,
       count(DISTINCT id_fecha) AS distinct_keys
FROM dim_calendar
UNION ALL SELECT 'd_empresa', 'id_empresa', count(*), count(DISTINCT id_empresa) FROM dim_company
UNION ALL SELECT 'd_proveedor', 'id_proveedor', count(*),
                 count(DISTINCT (nit_proveedor, razon_social))
          FROM suppliers_without_key
UNION ALL SELECT 'd_cuenta_contable', 'id_cuenta', count(*), count(DISTINCT id_cuenta)
          FROM dim_account
UNION ALL SELECT 'd_entidad_financiera', 'id_entidad', count(*), count(DISTINCT id_entidad)
          FROM dim_bank
UNION ALL SELECT 'd_personal', 'id_personal', count(*), count(DISTINCT id_personal) FROM dim_staff
UNION ALL SELECT 'fact_compras', 'id_fact_compra', count(*), count(DISTINCT id_fact_compra)
          FROM purchase_facts_with_supplier
UNION ALL SELECT 'fact_bancarizacion', 'id_fact_bancarizacion', count(*),
                 count(DISTINCT (id_detalle_oltp, id_entidad))
          FROM fact_bank_payments
UNION ALL SELECT 'fact_control_fiscal_ventas', 'id_fact_control', count(*),
                 count(DISTINCT (daily, id_registro_oltp))
          FROM (SELECT false AS daily, id_registro_oltp FROM fact_fiscal_monthly
                UNION ALL SELECT true, id_registro_oltp FROM fact_fiscal_daily_sales)
