SELECT
    game_id, outcome,
    ((row_number() OVER (PARTITION BY outcome ORDER BY md5('42:' || game_id)) - 1) % 5)::INTEGER AS fold
FROM board_games
WHERE outcome IS NOT NULL
