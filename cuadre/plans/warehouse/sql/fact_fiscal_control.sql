-- uses: fact_fiscal_monthly, fact_fiscal_daily_sales
SELECT * FROM fact_fiscal_monthly
UNION ALL
SELECT * FROM fact_fiscal_daily_sales
