-- uses: company_purchases, view_purchases, fact_bank_payments, fact_fiscal_monthly
SELECT source, idempresa, anio::INT AS anio,
       count(*) AS lake_rows, sum(amount) AS lake_amount,
       sum(facts)::BIGINT AS fact_rows, sum(amount * facts::INT) AS fact_amount,
       sum(shown)::BIGINT AS view_rows, sum(amount * shown::INT) AS view_amount,
       sum(if(shown = 0, amount, 0)) AS lost_amount,
       sum(amount * greatest(shown::INT - 1, 0)) AS repeated_amount
FROM (
    SELECT 'compra' AS source, idempresa, year(fechaprov) AS anio,
           coalesce(totalfact, 0)::DECIMAL(21, 5) AS amount,
           (SELECT count(*) FROM purchase_facts_with_supplier
            WHERE id_compra_oltp = idcompra) AS facts,
           (SELECT count(*) FROM view_purchases WHERE id_fact_compra = idcompra) AS shown
    FROM company_purchases
    UNION ALL
    SELECT 'bancarizacion_detalle', idempresa, year(fecha), coalesce(p.monto_percibido, 0),
           count(*), count(*) FILTER (id_fecha IS NOT NULL AND c.id_empresa IS NOT NULL)
    FROM current_payments p
    JOIN fact_bank_payments f ON id_detalle_oltp = iddetalle
    LEFT JOIN dim_company c ON c.id_empresa = f.id_empresa
    GROUP BY iddetalle, idempresa, fecha, p.monto_percibido
    UNION ALL
    SELECT 'seguimiento', idempresa, ano, coalesce(total, 0),
           count(id_registro_oltp), count(id_registro_oltp)
    FROM current_followups LEFT JOIN fact_fiscal_monthly ON id_registro_oltp = idsgto
    GROUP BY idsgto, idempresa, ano, total
)
GROUP BY source, idempresa, anio
