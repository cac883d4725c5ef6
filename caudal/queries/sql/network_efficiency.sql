-- uses: deliveries, usable_readings
SELECT category,
       volume_m3,
       100 * volume_m3 / nullif(supplied, 0) AS share_pct,
       printf('%.1f%%', share_pct) AS share_text
FROM (
    SELECT supplied,
           unnest(['billed', 'unaccounted']) AS category,
           unnest([billed, supplied - billed]) AS volume_m3
    FROM (
        SELECT (SELECT coalesce(sum(volumen_m3), 0) FROM deliveries) AS supplied,
               (SELECT coalesce(sum(consumo_total), 0) FROM usable_readings) AS billed
    )
)
