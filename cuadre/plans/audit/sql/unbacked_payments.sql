-- uses: invoices_with_payments
SELECT *, CASE WHEN idempresa IS NULL OR nit_contraparte IS NULL THEN 'incomplete_citation'
               WHEN amount IS NULL THEN 'no_invoice' ELSE 'overpaid' END AS problem
FROM (
    SELECT idempresa, kind, nit_contraparte, numfact, count(*) AS payments,
           coalesce(sum(monto_percibido), 0)::DECIMAL(28, 2) AS paid, amount
    FROM (
        SELECT p.*, coalesce(i.kind, lower(tipo_transaccion)) AS kind,
               if(i.kind IS NULL, NULL, coalesce(i.amount, 0)) AS amount
        FROM current_payments p
        LEFT JOIN invoices_with_payments i
            ON i.idempresa = p.idempresa AND party = nit_contraparte AND i.numfact = p.numfact
            AND lower(tipo_transaccion) IS DISTINCT FROM if(i.kind = 'compra', 'venta', 'compra')
        WHERE p.numfact IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY iddetalle ORDER BY coalesce(i.amount, 0) DESC, i.kind) = 1
    )
    GROUP BY ALL
)
WHERE amount IS NULL OR paid > amount
