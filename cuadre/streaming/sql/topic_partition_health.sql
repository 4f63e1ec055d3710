SELECT particion, count(*) AS messages, min(posicion) AS first_position,
       max(posicion) AS last_position, coalesce(sum(skipped), 0)::BIGINT AS missing,
       count(*) FILTER (enviado < newest) AS late,
       max(date_sub('second', enviado, newest)) AS most_seconds_late
FROM (
    SELECT *, max(enviado) OVER arrival AS newest,
           posicion - lag(posicion) OVER arrival - 1 AS skipped
    FROM mensajes_compra
    WINDOW arrival AS (PARTITION BY particion ORDER BY posicion)
)
GROUP BY particion
