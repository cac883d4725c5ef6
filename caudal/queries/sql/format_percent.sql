-- uses: usable_levels
SELECT id, printf('%.1f%%', level_pct) AS level_text FROM usable_levels
