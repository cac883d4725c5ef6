-- uses: expected_consumption
SELECT count(*) AS zones,
       avg(abs(desviacion_consumo)) AS mae,
       1 - avg(desviacion_consumo ** 2) / nullif(var_pop(consumo_total), 0) AS r2
FROM expected_consumption
