-- uses: usable_readings, normal_forms, tariff_blocks
SELECT id_toma, periodo, id_lectura, normalized AS uso, consumo_total,
       sum((lower_m3 = 0 OR consumo_total > lower_m3)::INT)::INT AS top_block,
       sum(price * greatest(least(consumo_total, upper_m3) - lower_m3, 0)) AS amount
FROM usable_readings
LEFT JOIN normal_forms ON raw_name = uso
LEFT JOIN tariff_blocks USING (normalized)
GROUP BY ALL
