-- uses: unfilled_master
SELECT alcaldia, vocacion_principal, poblacion, consumo_total, consumo_per_capita,
       row_number() OVER (ORDER BY round(consumo_per_capita, 6) DESC, alcaldia) AS overall_rank,
       row_number() OVER (
           PARTITION BY vocacion_principal ORDER BY round(consumo_per_capita, 6) DESC, alcaldia
       ) AS land_use_rank
FROM unfilled_master
WHERE consumo_per_capita IS NOT NULL
