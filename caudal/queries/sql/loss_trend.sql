-- uses: zone_water_balance
SELECT alcaldia,
       count(*) AS periods,
       avg(pct) AS mean_pct,
       arg_max(pct, years) AS latest_pct,
       regr_slope(pct, years) AS points_per_year,
       points_per_year > 2 * sqrt(
           greatest(var_pop(pct) / var_pop(years) - points_per_year ** 2, 0) / (periods - 2)
       ) AS worsening
FROM (
    SELECT alcaldia, unaccounted_pct AS pct, (periodo - DATE '1970-01-01') / 365.25 AS years
    FROM zone_water_balance
    WHERE unaccounted_pct IS NOT NULL
)
GROUP BY alcaldia
HAVING count(*) >= 4
