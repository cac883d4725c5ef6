-- The size and steadiness of each meter's use.
-- uses: usable_readings
SELECT id_toma,
       count(*) AS readings,
       ln(1 + avg(consumo_total)) AS log_mean,
       coalesce(stddev_pop(consumo_total) / nullif(avg(consumo_total), 0), 0) AS variation,
       avg((consumo_total = 0)::INT) AS zero_share
FROM usable_readings
GROUP BY id_toma
HAVING count(*) >= 3
