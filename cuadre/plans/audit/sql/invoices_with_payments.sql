-- uses: company_purchases, company_sales, current_payments
SELECT i.*, count(iddetalle) AS payments,
       coalesce(sum(monto_percibido), 0)::DECIMAL(28, 2) AS paid,
       max(fecha)::DATE AS last_paid_on
FROM (
    SELECT 'compra' AS kind, idcompra AS invoice_id, idempresa, totalfact AS amount,
           nitprov AS party, numfact, fechaprov AS issued_on
    FROM company_purchases
    UNION ALL
    SELECT 'venta', idventa, idempresa, importetotal, nitcliente, numfact, fechacliente
    FROM company_sales
) i
LEFT JOIN current_payments p
    ON p.idempresa = i.idempresa AND nit_contraparte = party AND p.numfact = i.numfact
    AND lower(tipo_transaccion) = kind
GROUP BY ALL
