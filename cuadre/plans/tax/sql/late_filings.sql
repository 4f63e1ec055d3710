-- uses: filings, current_companies
SELECT idempresa, periodo,
       (periodo + INTERVAL 1 MONTH)::DATE + 12 + right(nit::TEXT, 1)::INT AS due_on,
       min(created_at)::DATE AS filed_on, (filed_on - due_on)::INT AS days_late
FROM filings JOIN current_companies USING (idempresa)
GROUP BY idempresa, periodo, nit
HAVING days_late > 0
