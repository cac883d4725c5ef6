-- The last loaded record of each meter and period.
SELECT *
FROM consumo
WHERE id_toma IS NOT NULL AND periodo IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_toma, periodo ORDER BY fecha_carga DESC, id_lectura DESC
) = 1
