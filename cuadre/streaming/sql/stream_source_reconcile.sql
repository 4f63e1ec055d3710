-- uses: latest_messages, current_purchases
SELECT idcompra,
       CASE WHEN p.idcompra IS NULL THEN 'not_booked'
            WHEN m.idcompra IS NULL
                THEN if(updated_at >= (SELECT min(enviado) FROM mensajes_compra), 'not_sent', NULL)
            WHEN m.nitProv IS DISTINCT FROM p.nitprov OR m.numfact IS DISTINCT FROM p.numfact
                OR (m.totalFact IS NULL) <> (p.totalfact IS NULL)
                OR abs(m.totalFact - p.totalfact) >= 0.005 THEN 'differs' END AS problem,
       m.totalFact AS stream_total, p.totalfact AS source_total
FROM latest_messages m FULL JOIN current_purchases p USING (idcompra)
WHERE problem IS NOT NULL
