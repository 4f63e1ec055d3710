-- uses: payments_with_banks
SELECT iddetalle AS id_detalle_oltp,
       CAST(strftime(fecha, '%Y%m%d') AS INT) AS id_fecha, idempresa AS id_empresa, id_entidad,
       coalesce(monto_percibido, 0) AS monto_percibido, tipo_transaccion, forma_pago,
       excluido AS es_excluido
FROM payments_with_banks
