-- uses: build_master, regression_fits
SELECT alcaldia,
       consumo_total,
       intercept + slope_a * poblacion + slope_b * densidad_poblacional AS consumo_teorico_esperado,
       consumo_total - consumo_teorico_esperado AS desviacion_consumo
FROM build_master JOIN regression_fits ON fit = 'all'
