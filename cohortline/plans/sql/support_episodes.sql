WITH days AS (
    SELECT pid, if(form_table = 'fun_res', 'vmni', 'peg') AS device, fecha_visita AS day,
        arg_max(coalesce(portador_peg, portador_vmni), row_no) AS in_use
    FROM union_visit_forms
    WHERE pid IS NOT NULL AND plausible(fecha_visita) IS NOT NULL
        AND coalesce(portador_peg, portador_vmni) IS NOT NULL
    GROUP BY ALL
),
-- The days of one episode share their next "no" day.
ended AS (
    SELECT *, (
        SELECT min(day) FROM days later
        WHERE (later.pid, later.device) = (d.pid, d.device) AND later.day > d.day
            AND NOT later.in_use
    ) AS end_date
    FROM days d
    WHERE in_use
)
SELECT pid, device,
    (row_number() OVER (PARTITION BY pid, device ORDER BY min(day)))::INT AS episode_no,
    min(day) AS start_date, max(day) AS last_seen, end_date, count(*) AS n_days
FROM ended
GROUP BY pid, device, end_date
