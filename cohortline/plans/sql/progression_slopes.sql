WITH slopes AS (
    SELECT pid, count(*) AS n_days, (max(fecha_visita) - min(fecha_visita))::INT AS span_days,
        regr_slope(alsfrs_total, months) AS slope_total,
        regr_slope(alsfrs_bulbar, months) AS slope_bulbar,
        regr_slope(alsfrs_fmotor, months) AS slope_fmotor,
        regr_slope(alsfrs_gmotor, months) AS slope_gmotor,
        regr_slope(alsfrs_resp, months) AS slope_resp
    FROM (SELECT *, (fecha_visita - DATE '2010-01-01') / 30.4375 AS months FROM daily_scores)
    WHERE alsfrs_total IS NOT NULL
    GROUP BY pid
)
SELECT pid, n_days, span_days,
    if(abs(COLUMNS('slope_.*')) < 1e-9, 0, COLUMNS('slope_.*')) AS '\0'
FROM slopes
WHERE n_days >= 3
