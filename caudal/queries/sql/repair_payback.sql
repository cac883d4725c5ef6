-- uses: latest_analyses, block_tariff_billing, usable_readings, current_reports, zone_keys
WITH prices AS (
    SELECT zone_key, sum(amount) / nullif(sum(billed.consumo_total), 0) AS price
    FROM block_tariff_billing billed JOIN usable_readings USING (id_lectura) JOIN zone_keys USING (alcaldia)
    WHERE amount IS NOT NULL
    GROUP BY zone_key
), leaks AS (
    SELECT zone.zone_key, count(*) AS leaks
    FROM current_reports JOIN zone_keys zone USING (alcaldia) JOIN zone_keys kind ON kind.alcaldia = tipo_falla
    WHERE fecha_atencion IS NULL AND kind.normalized = 'FUGA'
    GROUP BY ALL
)
SELECT alcaldia,
       deviation AS m3_exceso,
       coalesce(price, 18) AS tariff,
       coalesce(leaks.leaks, 0) AS open_leaks,
       (3000 + 1500 * open_leaks)::DOUBLE AS repair_cost,
       m3_exceso * tariff * 0.35 AS yearly_saving,
       repair_cost / nullif(yearly_saving, 0) AS payback_years,
       100 * (3 * yearly_saving - repair_cost) / repair_cost AS roi_pct,
       row_number() OVER (ORDER BY round(payback_years, 6) NULLS LAST, alcaldia) AS priority
FROM latest_analyses
LEFT JOIN zone_keys USING (alcaldia)
LEFT JOIN prices USING (zone_key)
LEFT JOIN leaks USING (zone_key)
WHERE deviation > 0
