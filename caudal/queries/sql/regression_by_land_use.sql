-- uses: build_master, regression_fits
SELECT coalesce(m.vocacion_principal, 'unknown') AS vocacion_principal,
       count(*) AS zones,
       any_value(f.intercept) AS intercept,
       any_value(slope_a) AS coef_poblacion,
       any_value(slope_b) AS coef_densidad,
       avg(abs(consumo_total - f.intercept - slope_a * poblacion - slope_b * densidad_poblacional))
           AS mae
FROM build_master m
LEFT JOIN regression_fits f
    ON fit = 'use ' || coalesce(m.vocacion_principal, 'unknown')
    AND f.zones >= 4 AND collinearity <= 0.999999
GROUP BY 1
