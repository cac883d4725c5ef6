-- Each normalized variant with the smallest name that it stands for.
-- uses: normal_forms
SELECT v.normalized AS variante, min(t.normalized) AS target
FROM aliases a
JOIN normal_forms v ON v.raw_name = a.variante
JOIN normal_forms t ON t.raw_name = a.alcaldia
WHERE v.normalized IS NOT NULL AND t.normalized IS NOT NULL
GROUP BY 1
