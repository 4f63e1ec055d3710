-- uses: invoices_with_payments
SELECT kind, invoice_id, idempresa, amount, payments, paid,
       CASE WHEN payments = 0 THEN 'unbanked' WHEN paid >= amount THEN 'covered'
            ELSE 'partial' END AS status
FROM invoices_with_payments
WHERE amount >= 50000
