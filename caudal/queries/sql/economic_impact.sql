-- uses: latest_analyses
SELECT alcaldia,
       deviation AS m3_desviados,
       deviation * 18 AS impacto,
       format('{:,.2f}', impacto) AS impacto_texto
FROM latest_analyses
