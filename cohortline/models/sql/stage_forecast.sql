WITH RECURSIVE states AS (
    SELECT unnest(['0', '1', '2', '3', '4', 'dead']) AS state
),
moves AS (
    SELECT mitos::VARCHAR AS from_state,
        lead(mitos::VARCHAR, 1, if(died, 'dead', NULL))
            OVER (PARTITION BY pid ORDER BY fecha_visita) AS to_state
    FROM daily_scores
    JOIN patient_summary USING (pid)
    WHERE mitos IS NOT NULL
),
one_step AS (
    SELECT a.state AS from_state, b.state AS to_state,
        coalesce(
            (SELECT avg((m.to_state = b.state)::INT) FROM moves m WHERE m.from_state = a.state),
            (a.state = b.state)::INT
        ) AS probability
    FROM states a, states b
),
chain AS (
    SELECT 1 AS n_steps, * FROM one_step
    UNION ALL
    SELECT n_steps + 1, chain.from_state, step.to_state, sum(chain.probability * step.probability)
    FROM chain
    JOIN one_step step ON step.from_state = chain.to_state
    WHERE n_steps < 12
    GROUP BY ALL
)
FROM chain
