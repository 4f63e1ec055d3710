-- uses: current_payments
SELECT nit_entidad_financiera,
       coalesce(sum(monto_percibido), 0)::DOUBLE AS total_monto_bancarizado,
       count(*) AS total_operaciones
FROM current_payments
GROUP BY ALL
