-- uses: current_companies
SELECT idempresa AS id_empresa, razonsocial AS razon_social, nit,
       direccionfiscal AS direccion_fiscal,
       coalesce(
           (SELECT arg_min(nombre, idcatalogo) FROM catalogo
            WHERE lista = 'actividad' AND nombre IS NOT NULL
              AND list_contains(c.idactividades, idcatalogo)),
           actividad, 'Sin Actividad Registrada') AS actividad_economica,
       mescierre AS mes_cierre
FROM current_companies c
