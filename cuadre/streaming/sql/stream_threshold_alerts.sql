-- uses: decoded_messages
SELECT DISTINCT idcompra, nitProv, totalFact FROM decoded_messages
WHERE idcompra IS NOT NULL AND totalFact >= 50000
