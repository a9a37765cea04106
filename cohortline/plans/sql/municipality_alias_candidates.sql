WITH names AS (
    SELECT municipio_residencia AS name, count(*) AS n FROM std_municipality
    WHERE name <> ''
    GROUP BY ALL
),
-- DuckDB's edit distance counts bytes, so each pair is first respelled with one byte per character.
pairs AS (
    SELECT rare.name AS spelling, rare.n AS n_rows,
        common.name AS suggestion, common.n AS suggestion_rows,
        list_distinct(string_split(spelling || suggestion, '')) AS alphabet,
        list_transform([spelling, suggestion], lambda text: array_to_string(
            list_transform(string_split(text, ''), lambda c: chr(list_position(alphabet, c))), ''
        )) AS respelled
    FROM names rare
    JOIN names common
        ON common.n >= 5 * rare.n AND abs(length(rare.name) - length(common.name)) <= 2
)
SELECT spelling, n_rows, suggestion,
    levenshtein(respelled[1], respelled[2])::INT AS edits, suggestion_rows
FROM pairs
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY edits, -suggestion_rows, suggestion) = 1
