WITH entries AS (
    SELECT form_table, read_date(fecha) AS visited,
        try_strptime(created_datetime, '%Y-%m-%d %H:%M:%S') AS moment,
        if(moment::VARCHAR = created_datetime, moment::DATE, NULL) AS entered
    FROM raw_visits
)
SELECT form_table, date_trunc('week', entered)::DATE AS week_start,
    count(*) AS n_forms,
    count(*) FILTER (visited IS NULL) AS n_undated,
    count(*) FILTER (entered - visited > 30) AS n_late,
    count(*) FILTER (visited > entered) AS n_future
FROM entries
GROUP BY ALL
