WITH regions AS (
    SELECT t.*,
        CASE WHEN disnea = 0 OR insuf_resp < 4 THEN '4B' WHEN indicacion_peg THEN '4A' END AS late,
        (lenguaje < 4 OR salivacion < 4 OR deglucion < 4)::INT AS bulbar,
        (escritura < 4 OR cortar_sin_peg < 4)::INT AS arms,
        (caminar < 4)::INT AS legs
    FROM peg_state_timeline t
    LEFT JOIN curate_functional f ON f.row_no = t.functional_row_no
),
-- Unknown ranks between unaffected and affected, so the maximum is the three-valued OR.
table_wide AS (
    SELECT (nullif(max(coalesce(bulbar, 0.5)), 0.5) + nullif(max(coalesce(arms, 0.5)), 0.5))::INT
    FROM regions
)
SELECT functional_row_no, nutrition_row_no, pid, fecha_visita,
    coalesce(late, ((FROM table_wide) + legs)::VARCHAR) AS kings_c,
    coalesce(late, (bulbar + arms + legs)::VARCHAR) AS kings_visit
FROM regions
WHERE functional_row_no IS NOT NULL
