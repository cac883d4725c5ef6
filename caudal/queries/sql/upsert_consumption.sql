-- uses: current_readings
SELECT id_toma, periodo, id_lectura, alcaldia, consumo_total, fecha_carga FROM current_readings
