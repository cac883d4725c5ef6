-- uses: daily_analyses
SELECT a.riesgo AS from_risk,
       b.riesgo AS to_risk,
       count(*) AS transitions,
       100 * transitions / sum(transitions) OVER (PARTITION BY from_risk) AS share_pct
FROM daily_analyses a
ASOF JOIN daily_analyses b ON a.alcaldia = b.alcaldia AND a.run_date < b.run_date
GROUP BY 1, 2
