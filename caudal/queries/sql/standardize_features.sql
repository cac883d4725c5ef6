-- uses: feature_select
SELECT alcaldia,
       coalesce((c - avg(c) OVER ()) / nullif(stddev_pop(c) OVER (), 0), 0) AS z_per_capita,
       coalesce((d - avg(d) OVER ()) / nullif(stddev_pop(d) OVER (), 0), 0) AS z_density,
       coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS z_reports
FROM feature_select AS features(alcaldia, c, d, r)
