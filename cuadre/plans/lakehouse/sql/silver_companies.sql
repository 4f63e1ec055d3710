-- uses: current_companies
SELECT * FROM current_companies
