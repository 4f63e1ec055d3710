-- uses: invoices_with_payments
SELECT idempresa, kind, year(issued_on)::INT AS anio, count(*) AS invoices,
       sum(amount)::DECIMAL(28, 2) AS settled,
       sum(amount::DECIMAL(28, 2) * (last_paid_on - issued_on)::INT)::DOUBLE / sum(amount)::DOUBLE
           AS mean_days,
       max(last_paid_on - issued_on)::INT AS longest_days
FROM invoices_with_payments
WHERE amount > 0 AND paid >= amount AND issued_on IS NOT NULL AND last_paid_on IS NOT NULL
GROUP BY ALL
