-- uses: invoiced_months
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY idempresa ORDER BY periodo) AS nth
    FROM invoiced_months
), carried AS (
    SELECT idempresa, nth, 0::DECIMAL(28, 2) AS saldo_anterior FROM numbered WHERE nth = 1
    UNION ALL
    SELECT idempresa, nth + 1, greatest(0, saldo_anterior + credito - debito)
    FROM carried JOIN numbered USING (idempresa, nth)
)
SELECT idempresa, periodo, debito, credito, saldo_anterior,
       greatest(0, debito - credito - saldo_anterior)::DECIMAL(28, 2) AS iva_a_pagar,
       greatest(0, saldo_anterior + credito - debito)::DECIMAL(28, 2) AS saldo,
       (ventas * 0.03)::DECIMAL(31, 5) AS monto_it
FROM numbered JOIN carried USING (idempresa, nth)
