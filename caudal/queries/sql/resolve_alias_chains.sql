-- uses: alias_pointers
WITH RECURSIVE moves AS (
    SELECT * FROM alias_pointers WHERE variante <> target
), walks(variante, reached, visited) AS (
    SELECT variante, variante, [variante] FROM alias_pointers
    UNION ALL
    SELECT w.variante, m.target, list_append(w.visited, m.target)
    FROM walks w JOIN moves m ON m.variante = w.reached
    WHERE NOT list_contains(w.visited, m.target)
)
SELECT variante, reached AS final_name, (len(visited) - 1)::INT AS hops, reached IS NULL AS circular
FROM alias_pointers
LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT variante FROM moves)) USING (variante)
