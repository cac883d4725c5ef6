-- uses: rated_analyses
SELECT id, format('{:,.2f}', deviation * 18) AS impacto_texto FROM rated_analyses
