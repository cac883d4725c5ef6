-- The master with its ratios, before any gap is filled.
-- uses: master_join
SELECT *,
       consumo_total / nullif(poblacion, 0) AS consumo_per_capita,
       poblacion / nullif(superficie_km2, 0) AS densidad_poblacional
FROM master_join
