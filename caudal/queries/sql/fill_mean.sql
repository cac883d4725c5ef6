-- uses: unfilled_master
SELECT alcaldia,
       vocacion_principal,
       coalesce(superficie_km2, avg(superficie_km2) OVER (), 0) AS superficie_km2,
       coalesce(poblacion, avg(poblacion) OVER (), 0) AS poblacion,
       coalesce(consumo_total, avg(consumo_total) OVER (), 0) AS consumo_total,
       coalesce(total_reportes, avg(total_reportes) OVER (), 0) AS total_reportes,
       coalesce(consumo_per_capita, avg(consumo_per_capita) OVER (), 0) AS consumo_per_capita,
       coalesce(densidad_poblacional, avg(densidad_poblacional) OVER (), 0) AS densidad_poblacional
FROM unfilled_master
