-- uses: regression_fits
SELECT zones, intercept, slope_a AS coef_poblacion, slope_b AS coef_densidad
FROM regression_fits
WHERE fit = 'all'
