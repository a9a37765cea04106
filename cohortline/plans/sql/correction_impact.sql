WITH no_patches AS (FROM patches LIMIT 0),
no_exclusions AS (FROM exclusions LIMIT 0),
uncorrected AS (
    WITH patches AS (FROM no_patches), exclusions AS (FROM no_exclusions)
    FROM ($published_rows)
),
counted AS (
    SELECT output_name, pid, count(*) FILTER (is_old) AS was, count(*) FILTER (NOT is_old) AS now
    FROM (SELECT *, true AS is_old FROM uncorrected UNION ALL SELECT *, false FROM ($published_rows))
    GROUP BY output_name, pid, content
)
SELECT output_name, pid, sum(was)::BIGINT AS n_before, sum(now)::BIGINT AS n_after,
    sum(greatest(was - now, 0))::BIGINT AS n_removed,
    sum(greatest(now - was, 0))::BIGINT AS n_added
FROM counted
GROUP BY ALL
HAVING n_removed + n_added > 0
