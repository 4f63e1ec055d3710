SELECT idcuenta AS id_cuenta, cod AS codigo_cuenta, a.nombre AS descripcion,
       coalesce(vidautil, 0) AS vida_util, coalesce(pdep, 0) AS porcentaje_depreciacion
FROM cuenta a LEFT JOIN catalogo ON lista = 'af_cuentas' AND lower(codigo) = lower(cod)
QUALIFY row_number() OVER (PARTITION BY idcuenta ORDER BY idcatalogo) = 1
