-- uses: dim_account
SELECT activos.*, (costo::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
       CASE WHEN round(12 * vida_util) BETWEEN 1 AND 1200
            THEN round(12 * vida_util)::INT END AS life
FROM activos LEFT JOIN dim_account ON idcuenta = id_cuenta
