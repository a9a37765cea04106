SELECT row_no, pid, fecha_visita,
    caminar <= 1 OR vestido <= 1 AS lost_movement,
    deglucion <= 1 AS lost_swallowing,
    lenguaje <= 1 OR escritura <= 1 AS lost_communication,
    disnea <= 1 OR insuf_resp <= 2 AS lost_breathing,
    lost_movement::INT + lost_swallowing::INT + lost_breathing::INT + lost_communication::INT
        AS mitos,
    lost_movement::INT + lost_swallowing::INT + lost_breathing::INT
        + (lenguaje <= 1 AND escritura <= 1)::INT AS mitos_strict
FROM curate_functional
