-- uses: payments_with_banks
SELECT id_entidad, coalesce(nombre, 'Sin Banco Registrado') AS banco, forma_pago,
       CASE WHEN excluido = 1 THEN 'excluded' WHEN id_entidad IS NULL THEN 'unregistered'
            ELSE 'compliant' END AS estado,
       count(*) AS operaciones, sum(monto_percibido)::DECIMAL(28, 2) AS monto
FROM payments_with_banks
WHERE bank_number = 0 AND monto_percibido >= 50000
GROUP BY ALL
