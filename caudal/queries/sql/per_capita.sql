-- uses: unfilled_master
SELECT alcaldia, consumo_total, poblacion, consumo_per_capita FROM unfilled_master
