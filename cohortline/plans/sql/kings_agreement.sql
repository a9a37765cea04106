WITH rated AS (
    SELECT stage_rule, kings_r AS recorded_stage, computed_stage
    FROM staged_visits
    UNPIVOT (computed_stage FOR stage_rule IN (kings_c, kings_visit))
    WHERE kings_r IN ('0', '1', '2', '3', '4A', '4B')
),
chance AS (
    SELECT stage_rule, sum(recorded.n * computed.n) AS pairs
    FROM (SELECT stage_rule, recorded_stage AS stage, count(*) AS n FROM rated GROUP BY ALL)
        AS recorded
    JOIN (SELECT stage_rule, computed_stage AS stage, count(*) AS n FROM rated GROUP BY ALL)
        AS computed
        USING (stage_rule, stage)
    GROUP BY ALL
),
overall AS (
    SELECT stage_rule, avg((recorded_stage = computed_stage)::INT) AS agreement,
        coalesce(any_value(pairs), 0) / count(*) ^ 2 AS expected
    FROM rated
    LEFT JOIN chance USING (stage_rule)
    GROUP BY ALL
)
SELECT stage_rule, recorded_stage, computed_stage, count(*) AS n_rows, agreement,
    (agreement - expected) / nullif(1 - expected, 0) AS kappa
FROM rated
JOIN overall USING (stage_rule)
GROUP BY ALL
