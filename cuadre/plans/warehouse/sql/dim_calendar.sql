-- uses: current_purchases, current_payments, read_followups
SELECT CAST(strftime(fecha, '%Y%m%d') AS INT) AS id_fecha, fecha,
       CAST(year(fecha) AS INT) AS anio, CAST(month(fecha) AS INT) AS mes,
       monthname(fecha) AS nombre_mes, CAST(quarter(fecha) AS INT) AS trimestre,
       CAST(weekofyear(fecha) AS INT) AS semana_anio
FROM (
    SELECT fechaprov AS fecha FROM current_purchases
    UNION SELECT CAST(fecha AS DATE) FROM current_payments
    UNION SELECT fechacliente FROM ventaestandar
    UNION SELECT CAST(created_at AS DATE) FROM read_followups
    UNION SELECT try(make_date(ano, coalesce(named_month, 1), 1)) FROM read_followups
          WHERE mes IS NOT NULL AND ano BETWEEN 1000 AND 9999
)
WHERE fecha IS NOT NULL
