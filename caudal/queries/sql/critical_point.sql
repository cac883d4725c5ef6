-- uses: cutoff_levels
SELECT reservoir_id,
       count(*) AS years_measured,
       first(cutoff_year ORDER BY level_pct, cutoff_year) AS critical_year,
       min(level_pct) AS critical_pct,
       max(cutoff_year) AS latest_year,
       arg_max(level_pct, cutoff_year) AS latest_pct
FROM cutoff_levels
GROUP BY reservoir_id
