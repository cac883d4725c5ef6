-- uses: deliveries
SELECT periodo,
       coalesce(d.fuente, 'unknown') AS fuente,
       sum(volumen_m3) AS volume_m3,
       100 * volume_m3 / nullif(sum(volume_m3) OVER (PARTITION BY periodo), 0) AS share_pct
FROM deliveries d
WHERE periodo IS NOT NULL
GROUP BY 1, 2
