-- uses: unfilled_master
SELECT alcaldia, poblacion, superficie_km2, densidad_poblacional FROM unfilled_master
