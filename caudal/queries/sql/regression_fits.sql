-- Least-squares fits on all zones, without each fold, per land use and per period.
-- The coefficients are null where the solution isn't unique.
-- uses: zone_folds, zone_periods
WITH training(fit, a, b, y) AS (
    SELECT unnest(
               ['all', 'use ' || coalesce(vocacion_principal, 'unknown')]
               || ['fold ' || other FOR other IN range(5) IF other <> fold]
           ),
           poblacion, densidad_poblacional, consumo_total
    FROM zone_folds
    UNION ALL
    SELECT 'period ' || periodo, poblacion, densidad_poblacional, consumo_total FROM zone_periods
)
SELECT fit,
       count(*) AS zones,
       covar_pop(a, b) ** 2 / nullif(var_pop(a) * var_pop(b), 0) AS collinearity,
       nullif(var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2, 0) AS determinant,
       (var_pop(b) * covar_pop(y, a) - covar_pop(a, b) * covar_pop(y, b)) / determinant AS slope_a,
       (var_pop(a) * covar_pop(y, b) - covar_pop(a, b) * covar_pop(y, a)) / determinant AS slope_b,
       avg(y) - slope_a * avg(a) - slope_b * avg(b) AS intercept
FROM training
GROUP BY fit
