-- uses: zone_ranking, network_efficiency
SELECT alcaldia, ranking, riesgo, desviacion_consumo,
       desviacion_consumo * 18 AS impacto,
       coalesce(sum(impacto) OVER (), 0) AS dinero_riesgo,
       sum(greatest(impacto, 0)) OVER () AS dinero_exceso,
       format('{:,.2f}', dinero_riesgo) AS dinero_riesgo_texto,
       count(*) FILTER (riesgo = 'Alto') OVER () AS alertas_criticas,
       (SELECT share_pct FROM network_efficiency WHERE category = 'unaccounted') AS anc_porcentaje
FROM zone_ranking
