-- uses: zone_folds, regression_fits
SELECT fold,
       coalesce(any_value(zones), 0) AS train_zones,
       count(*) AS test_zones,
       avg(abs(miss)) AS mae,
       1 - avg(miss ** 2) / nullif(var_pop(consumo_total), 0) AS r2
FROM (
    SELECT *,
           consumo_total - intercept - slope_a * poblacion - slope_b * densidad_poblacional AS miss
    FROM zone_folds LEFT JOIN regression_fits ON fit = 'fold ' || fold
)
GROUP BY fold
