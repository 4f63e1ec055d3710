-- uses: current_purchases
SELECT * REPLACE (coalesce(totalfact, 0)::DOUBLE AS totalfact,
                  coalesce(importeneto, 0)::DOUBLE AS importeneto,
                  coalesce(creditofiscal, 0)::DOUBLE AS creditofiscal)
FROM current_purchases
