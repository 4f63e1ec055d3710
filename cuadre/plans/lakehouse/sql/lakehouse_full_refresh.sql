-- uses: gold_purchases_by_supplier, gold_payments_by_bank, gold_control_by_company
SELECT 'bronze' AS layer, 'compra' AS name, count(*) AS row_count,
       coalesce(sum(totalfact), 0)::DOUBLE AS amount
FROM compra
UNION ALL SELECT 'bronze', 'bancarizacion_detalle', count(*), coalesce(sum(monto_percibido), 0)
          FROM bancarizacion_detalle
UNION ALL SELECT 'bronze', 'seguimiento', count(*), coalesce(sum(total), 0) FROM seguimiento
UNION ALL SELECT 'bronze', 'empresa', count(*), NULL FROM empresa
UNION ALL SELECT 'bronze', 'persona', count(*), NULL FROM persona
UNION ALL SELECT 'silver', 'compras', count(*), coalesce(sum(totalfact), 0) FROM current_purchases
UNION ALL SELECT 'silver', 'bancarizacion', count(*), coalesce(sum(monto_percibido), 0)
          FROM current_payments
UNION ALL SELECT 'silver', 'control_registros', count(*), coalesce(sum(total), 0)
          FROM current_followups
UNION ALL SELECT 'silver', 'empresa', count(*), NULL FROM current_companies
UNION ALL SELECT 'gold', 'compras_por_proveedor', count(*),
                 coalesce(sum(total_compras_facturadas::DECIMAL(31, 2)), 0)
          FROM gold_purchases_by_supplier
UNION ALL SELECT 'gold', 'bancarizacion_por_banco', count(*),
                 coalesce(sum(total_monto_bancarizado::DECIMAL(31, 2)), 0)
          FROM gold_payments_by_bank
UNION ALL SELECT 'gold', 'control_por_empresa', count(*),
                 coalesce(sum(monto_total_impuestos::DECIMAL(31, 5)), 0)
          FROM gold_control_by_company
