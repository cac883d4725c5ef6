-- uses: unfilled_master
SELECT alcaldia,
       measure,
       count(value) OVER same_measure AS zones_with_value,
       avg(value) OVER same_measure AS mean_value,
       if(measure = 'total_reportes', 0, coalesce(mean_value, 0)) AS filled_with
FROM (
    SELECT alcaldia, COLUMNS(* EXCLUDE (alcaldia, vocacion_principal))::DOUBLE FROM unfilled_master
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (alcaldia))))
WINDOW same_measure AS (PARTITION BY measure)
QUALIFY value IS NULL
