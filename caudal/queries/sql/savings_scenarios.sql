-- uses: latest_analyses
SELECT alcaldia,
       scenario,
       deviation AS m3_exceso,
       deviation * repair_capacity AS m3_recovered,
       deviation * tariff * repair_capacity AS saving
FROM latest_analyses
JOIN scenarios ON isfinite(tariff) AND tariff >= 0 AND repair_capacity BETWEEN 0 AND 1
WHERE deviation > 0
