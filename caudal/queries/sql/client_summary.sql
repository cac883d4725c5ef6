-- uses: total_deviation, critical_alerts
SELECT m3_totales,
       m3_exceso,
       m3_totales * 18 AS dinero_riesgo,
       m3_exceso * 18 AS dinero_exceso,
       format('{:,.2f}', dinero_riesgo) AS dinero_riesgo_texto,
       alertas_criticas
FROM total_deviation POSITIONAL JOIN critical_alerts
