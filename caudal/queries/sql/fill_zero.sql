-- uses: unfilled_master
SELECT alcaldia, vocacion_principal, coalesce(COLUMNS(* EXCLUDE (alcaldia, vocacion_principal)), 0)
FROM unfilled_master
