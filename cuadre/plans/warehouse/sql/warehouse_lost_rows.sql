-- uses: current_purchases, read_followups, purchase_facts_with_supplier, fact_fiscal_monthly
SELECT 'compra' AS source, idcompra AS source_id,
       CASE WHEN idpuntoventa IN (SELECT idpuntoventa FROM puntoventa) THEN 'no_supplier'
            ELSE 'unknown_point_of_sale' END AS reason,
       CAST(totalfact AS DECIMAL(21, 5)) AS amount
FROM current_purchases ANTI JOIN purchase_facts_with_supplier ON idcompra = id_compra_oltp
UNION ALL
SELECT 'ventaestandar', idventa, 'no_date', importetotal FROM ventaestandar
WHERE fechacliente IS NULL
UNION ALL
SELECT 'seguimiento', idsgto,
       CASE WHEN ano IS NULL THEN 'no_year'
            WHEN written_month NOT BETWEEN 1 AND 12 THEN 'bad_month' ELSE 'not_in_calendar' END,
       total
FROM read_followups ANTI JOIN fact_fiscal_monthly ON idsgto = id_registro_oltp
