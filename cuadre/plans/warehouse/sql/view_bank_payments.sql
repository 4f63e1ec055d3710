-- uses: fact_bank_payments, dim_calendar, dim_company, dim_bank
SELECT fecha, anio, nombre_mes, razon_social AS empresa,
       coalesce(nombre, 'Sin Banco Registrado') AS banco_entidad,
       coalesce(sigla, 'S/B') AS sigla_banco,
       monto_percibido, tipo_transaccion, forma_pago, es_excluido
FROM fact_bank_payments
JOIN dim_calendar USING (id_fecha)
JOIN dim_company USING (id_empresa)
LEFT JOIN dim_bank USING (id_entidad)
