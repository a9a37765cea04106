WITH texts AS (
    SELECT *,
        replace(fecha, '/', '-') AS hyphenated,
        regexp_replace(fecha, '^ *(\d{4})-(\d\d?)-(\d\d?)', '\3-\2-\1 ') AS reversed,
        regexp_extract(hyphenated, '^ *(\d\d?)- *(\d\d?)- *(\d+)', ['d', 'm', 'y']) AS typed,
        try_strptime(created_datetime, '%Y-%m-%d %H:%M:%S') AS moment,
        if(moment::VARCHAR = created_datetime, moment::DATE, NULL) AS entered
    FROM raw_visits
    ANTI JOIN (FROM patches WHERE field = 'fecha_visita') USING (form_table, id)
    WHERE form_table <> 'esc_val_ela' AND id IS NOT NULL AND pid IS NOT NULL
),
candidates AS (
    SELECT form_table, row_no, entered,
        typed.y = right(year::VARCHAR, 2) OR levenshtein(typed.y, year::VARCHAR) = 1 AS is_likely,
        count(*) FILTER (is_likely) OVER (PARTITION BY form_table, row_no) AS n_likely,
        try(make_date(year, typed.m::INT, typed.d::INT)) AS day
    FROM texts, range(2010, 2024) years (year)
    WHERE NOT regexp_full_match(typed.y, '201\d|202[0-3]')
),
repairs AS (
    SELECT form_table, row_no,
        max(day) FILTER (is_likely AND n_likely = 1) AS year_digits,
        max(day) FILTER ((is_likely OR n_likely = 0) AND day <= entered) AS year_of_entry
    FROM candidates
    GROUP BY ALL
),
readings AS (
    SELECT *,
        read_date(fecha) AS as_typed,
        read_date(hyphenated) AS slashes,
        read_date(reversed) AS year_first
    FROM texts
    LEFT JOIN repairs USING (form_table, row_no)
)
SELECT form_table, row_no, id, 'fecha_visita' AS field, fecha AS old_value,
    strftime(day, '%d-%m-%Y') AS new_value, rule
FROM readings
UNPIVOT (day FOR rule IN (slashes, year_first, year_digits, year_of_entry))
WHERE plausible(as_typed) IS NULL AND plausible(day) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY form_table, row_no
    ORDER BY list_position(['slashes', 'year_first', 'year_digits', 'year_of_entry'], rule)
)
