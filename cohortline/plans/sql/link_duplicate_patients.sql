WITH RECURSIVE registered AS (
    SELECT pid, nhc, nullif(translate(
        trim(cip, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '') AS card
    FROM curate_patients
    WHERE pid IS NOT NULL
),
links AS (
    SELECT a.pid, b.pid AS other FROM registered a JOIN registered b USING (nhc)
    UNION
    SELECT a.pid, b.pid FROM registered a JOIN registered b USING (card)
),
reached AS (
    SELECT pid, pid AS other FROM registered
    UNION
    SELECT reached.pid, links.other FROM reached JOIN links ON links.pid = reached.other
)
SELECT pid, min(other) AS person_pid, count(DISTINCT other) AS n_pids FROM reached GROUP BY pid
