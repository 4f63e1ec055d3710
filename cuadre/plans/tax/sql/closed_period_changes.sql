-- uses: filings
WITH filed AS (
    SELECT idempresa, periodo, min(created_at) AS filed_at FROM filings
    WHERE created_at IS NOT NULL GROUP BY ALL
), states AS (
    SELECT f.*, creditofiscal,
           updated_at = (SELECT max(updated_at) FROM compra
                         WHERE idcompra = s.idcompra AND updated_at <= filed_at) AS held_then,
           updated_at = (SELECT max(updated_at) FROM compra
                         WHERE idcompra = s.idcompra) AS holds_now
    FROM (SELECT DISTINCT * FROM compra JOIN puntoventa USING (idpuntoventa)) s
    JOIN filed f ON f.idempresa = s.idempresa AND periodo = date_trunc('month', fechaprov)
)
SELECT idempresa, periodo, filed_at,
       count(*) FILTER (held_then) AS count_then,
       coalesce(sum(creditofiscal) FILTER (held_then), 0)::DECIMAL(28, 2) AS credit_then,
       count(*) FILTER (holds_now) AS count_now,
       coalesce(sum(creditofiscal) FILTER (holds_now), 0)::DECIMAL(28, 2) AS credit_now
FROM states
GROUP BY ALL
HAVING count_then <> count_now OR credit_then <> credit_now
