-- Every spelling of a zone or of a kind of fault or use, with its normal form.
SELECT raw_name,
       nullif(trim(regexp_replace(
           upper(replace(strip_accents(raw_name), 'ß', 'ss')), '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g'
       )), '') AS normalized
FROM (
    SELECT alcaldia AS raw_name FROM superficie
    UNION SELECT alcaldia FROM demografico
    UNION SELECT alcaldia FROM consumo
    UNION SELECT alcaldia FROM reportes
    UNION SELECT alcaldia FROM suministro
    UNION SELECT alcaldia FROM anomalias
    UNION SELECT alcaldia FROM aliases
    UNION SELECT variante FROM aliases
    UNION SELECT tipo_falla FROM reportes
    UNION SELECT uso FROM consumo
)
