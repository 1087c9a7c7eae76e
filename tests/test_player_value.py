"""Player values against the spread on small schedules. All players and scores are made up."""

from __future__ import annotations

import numpy as np
import pytest

from courtline.operators.player_value import player_line_value


def values(spark, games: list[tuple], lines: list[tuple], logs: list[tuple], penalty: float) -> dict:
    ids = [g[0] for g in games]
    found = player_line_value(
        spark.createDataFrame(games, "gameId string, homeTeamId int, awayTeamId int, margin int"),
        spark.createDataFrame(lines, "gameId string, lineMargin double"),
        spark.createDataFrame([(g, "L") for g in ids], "gameId string, leagueSlug string"),
        spark.createDataFrame([(g, "2022-23") for g in ids], "gameId string, season string"),
        spark.createDataFrame(logs, "gameId string, teamId int, playerId int, min double"), penalty,
    )
    return {r.playerId: (r.games, r.value) for r in found.collect()}


def test_one_player_misses_the_worse_game(spark):
    """Team 1 beats its line by 6 with player 10 and by 0 without; 11 and 20 play both. Games c, d and e don't count."""
    games = [("a", 1, 2, 10), ("b", 1, 2, 4), ("c", 1, 2, None), ("d", 1, 2, 50), ("e", 1, 2, 50)]
    lines = [("a", 4.0), ("b", 4.0), ("c", 4.0), ("d", None), ("e", 4.0)]
    logs = [(g, t, p, 9.0) for g in "abcd" for t, p in ((1, 11), (2, 20))]
    logs += [("a", 1, 10, 5.0), ("b", 1, 10, 0.0), ("b", 3, 30, 9.0), ("e", 1, 11, 9.0)]
    assert values(spark, games, lines, logs, 1.0) == {10: (1, 2.0), 11: (2, 0.0), 20: (2, 0.0)}
    with pytest.raises(ValueError):
        values(spark, games, lines, logs, 0.0)


def test_values_equal_a_dense_fit(spark):
    draw = np.random.default_rng(3)
    games, logs, matrix, target = [], [], np.zeros((120, 47)), np.zeros(120)
    for i in range(120):
        home, away = map(int, draw.choice(6, 2, replace=False))
        games.append((str(i), home, away, int(draw.normal(2, 12))))
        matrix[i, [0, 1 + home, 1 + away]], target[i] = (1, 1, -1), games[-1][3] - 1.5
        for team, sign in ((home, 1), (away, -1)):
            for player in map(int, draw.choice(np.arange(6), 4, replace=False)):
                # The last player of a team plays for the next one too.
                number = min(team * 6 + player + (player == 5), 39)
                if matrix[i, 7 + number] == 0:
                    matrix[i, 7 + number] = sign
                    logs.append((str(i), team, number, 20.0))
    found = values(spark, games, [(g[0], 1.5) for g in games], logs, 10.0)
    penalty = np.diag([0.0] + [1.0] * 6 + [10.0] * 40)
    wanted = np.linalg.solve(matrix.T @ matrix + penalty, matrix.T @ target)
    assert {p: v for p, (_, v) in found.items()} == pytest.approx({p: wanted[7 + p] for p in found}, abs=2e-6)
    assert {p: n for p, (n, _) in found.items()} == {p: int(np.abs(matrix[:, 7 + p]).sum()) for p in found}
