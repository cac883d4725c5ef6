-- uses: usable_readings, meter_zero_runs, meter_drops, meter_spikes, zone_keys, tariff_blocks
WITH last_readings AS (
    FROM usable_readings QUALIFY row_number() OVER (PARTITION BY id_toma ORDER BY periodo DESC) = 1
), suspects AS (
    SELECT r.id_toma, zone.zone_key AS alcaldia, r.periodo,
           CASE WHEN previous_m3 IS NOT NULL THEN 'stopped'
                WHEN d.id_toma IS NOT NULL THEN 'drop'
                WHEN s.id_toma IS NOT NULL THEN 'spike'
           END AS sign,
           r.consumo_total,
           coalesce(previous_m3, d.baseline_m3, s.baseline_m3) AS usual_m3,
           kind.normalized AS uso
    FROM last_readings r
    LEFT JOIN meter_zero_runs z ON z.id_toma = r.id_toma AND last_period = r.periodo
    LEFT JOIN meter_drops d ON d.id_toma = r.id_toma
    LEFT JOIN meter_spikes s ON s.id_toma = r.id_toma AND s.periodo = r.periodo
    LEFT JOIN zone_keys zone ON zone.alcaldia = r.alcaldia
    LEFT JOIN zone_keys kind ON kind.alcaldia = r.uso
)
SELECT * EXCLUDE (uso),
       abs(consumo_total - usual_m3) AS m3_at_stake,
       (SELECT abs(sum(price * greatest(least(consumo_total, upper_m3) - lower_m3, 0))
                   - sum(price * greatest(least(usual_m3, upper_m3) - lower_m3, 0)))
        FROM tariff_blocks WHERE normalized = uso) AS amount_at_stake,
       row_number() OVER (
           PARTITION BY alcaldia ORDER BY round(m3_at_stake, 6) DESC, id_toma
       ) AS visit_order
FROM suspects
WHERE sign IS NOT NULL
