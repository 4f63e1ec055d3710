-- uses: decoded_messages
SELECT idPuntoVenta, min(enviado) AS first_sent, max(enviado) AS last_sent, count(*) AS messages
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY idPuntoVenta ORDER BY enviado) AS spell
    FROM (
        SELECT *, enviado - INTERVAL 168 HOUR
                  > lag(enviado) OVER (PARTITION BY idPuntoVenta ORDER BY enviado) AS opens
        FROM decoded_messages WHERE idPuntoVenta IS NOT NULL
    )
)
GROUP BY idPuntoVenta, spell
