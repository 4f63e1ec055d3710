-- uses: current_payments
SELECT * REPLACE (coalesce(monto_percibido, 0)::DOUBLE AS monto_percibido,
                  coalesce(excluido, 0) AS excluido)
FROM current_payments
