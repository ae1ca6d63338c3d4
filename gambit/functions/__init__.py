"""Column expressions: built-in Spark functions only, so they run inside codegen."""

from gambit.functions.outcome import classify_outcome, is_draw_code, score_pct, win_pct
from gambit.functions.pgn import (
    book_line_moves,
    eco_tag,
    pgn_datetime,
    pgn_end,
    pgn_moves,
    pgn_start,
)
from gambit.functions.times import duration_seconds, epoch_to_timestamp

__all__ = [
    "book_line_moves",
    "classify_outcome",
    "duration_seconds",
    "eco_tag",
    "epoch_to_timestamp",
    "is_draw_code",
    "pgn_datetime",
    "pgn_end",
    "pgn_moves",
    "pgn_start",
    "score_pct",
    "win_pct",
]
