-- uses: clean_demographics
SELECT alcaldia,
       poblacion,
       100 * p_nacoe / nullif(poblacion, 0) AS t_nacoe,
       100 * p_vivoe / nullif(poblacion, 0) AS t_vivoe,
       100 * p_3ym_hli / nullif(pob_3ymas, 0) AS t_3ym_hli,
       100 * p_3ym_hli_nhe / nullif(pob_3ymas, 0) AS t_3ym_hli_nhe,
       100 * p_3ym_hli_he / nullif(pob_3ymas, 0) AS t_3ym_hli_he,
       100 * p_afromex / nullif(poblacion, 0) AS t_afromex,
       100 * p_12ym_solt / nullif(p_12ymas, 0) AS t_12ym_solt,
       100 * p_12ym_casada / nullif(p_12ymas, 0) AS t_12ym_casada,
       100 * p_12ym_sepa / nullif(p_12ymas, 0) AS t_12ym_sepa,
       100 * p_catolica / nullif(poblacion, 0) AS t_catolica,
       100 * p_crieva / nullif(poblacion, 0) AS t_crieva,
       100 * p_otrasrel / nullif(poblacion, 0) AS t_otrasrel,
       100 * p_sinrel / nullif(poblacion, 0) AS t_sinrel
FROM clean_demographics
