"""Result codes to outcomes, and percentage columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Own result codes of the site, by outcome. Matching is exact and case-sensitive.
WIN_CODES = ["win"]
LOSS_CODES = ["checkmated", "timeout", "resigned"]
DRAW_CODES = ["agreed", "repetition", "stalemate", "insufficient", "50move"]
KNOWN_CODES = WIN_CODES + LOSS_CODES + DRAW_CODES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_outcome(code) -> Column:
    """'win', 'loss', 'draw', or 'other' for any other code, NULL included."""
    c = _col(code)
    return (
        F.when(c.isin(*WIN_CODES), "win")
        .when(c.isin(*LOSS_CODES), "loss")
        .when(c.isin(*DRAW_CODES), "draw")
        .otherwise("other")
    )


def is_draw_code(code) -> Column:
    return F.coalesce(_col(code).isin(*DRAW_CODES), F.lit(False))


def win_pct(wins, games) -> Column:
    """wins / games * 100, rounded half up to 2 places, in that order of operations."""
    return F.round(F.try_divide(_col(wins).cast("double"), _col(games).cast("double")) * 100, 2)


def score_pct(wins, draws, games) -> Column:
    """(wins + 0.5 * draws) / games * 100, rounded half up to 2 places."""
    points = _col(wins).cast("double") + F.lit(0.5) * _col(draws).cast("double")
    return F.round(F.try_divide(points, _col(games).cast("double")) * 100, 2)
