-- uses: expected_consumption
SELECT alcaldia, desviacion_consumo FROM expected_consumption
