-- uses: zone_periods, regression_fits
SELECT alcaldia,
       periodo,
       consumo_total,
       intercept + slope_a * poblacion + slope_b * densidad_poblacional AS consumo_teorico_esperado,
       consumo_total - consumo_teorico_esperado AS desviacion_consumo
FROM zone_periods JOIN regression_fits ON fit = 'period ' || periodo
