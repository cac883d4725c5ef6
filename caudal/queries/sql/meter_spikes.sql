-- uses: spiking_readings
SELECT id_toma, periodo, id_lectura, consumo_total, baseline_m3,
       consumo_total / baseline_m3 AS ratio
FROM spiking_readings
