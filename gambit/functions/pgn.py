"""PGN text to columns: move tokens, the declared ECO code and tag date-times.

All patterns are Java regular expressions evaluated by Spark, so parsing a
game's text never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Move-text clean-up, applied in this order.
TAG_SPAN = r"\[[^\]]*\]"  # '[' to the next ']', across lines
COMMENT_SPAN = r"\{[^}\n]*\}"  # '{...}' holding no '}' and no line break
RESULT_AT_END = r"(1-0|0-1|1/2-1/2|\*)\s*$"  # one result token at the very end
MOVE_NUMBER = r"\d+\.(\.\.)?"  # '12.' and '12...'
BOOK_MOVE_NUMBER = r"\d+\."  # book lines: '12.' only, so '1...' leaves '..'
TOKEN = r"(\S+)"
# The text up to its n-th run of characters, not counting runs of move numbers alone. Nothing is tried twice, so long texts need no deep stack.
FIRST_RUNS = r"^(?:\s*+(?:(?:\d++\.(?:\.\.)?+)++\s++)*+\S++){{0,{n}}}+"

# Tags. The leading '[' keeps 'Date' from matching 'EndDate'.
ECO_TAG = r'\[ECO\s+"([A-E]\d{2})"\]'
DATE_TAG = r'\[{name} "(\d{{4}}\.\d{{2}}\.\d{{2}})"\]'
TIME_TAG = r'\[{name} "(\d{{2}}:\d{{2}}:\d{{2}})"\]'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pgn_moves(pgn, most: int | None = None) -> Column:
    """Move tokens of a game, all or the first ``most``; NULL for NULL or empty text, [] for tags only."""
    text = F.nullif(_col(pgn), F.lit(""))
    text = F.regexp_replace(text, TAG_SPAN, "")
    text = F.regexp_replace(text, COMMENT_SPAN, "")
    if most is not None:
        # A result at the end takes up two runs at most, so what is cut off cannot change the first moves.
        text = F.regexp_extract(text, FIRST_RUNS.format(n=most + 2), 0)
    text = F.regexp_replace(text, RESULT_AT_END, "")
    text = F.regexp_replace(text, MOVE_NUMBER, "")
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), 1)
    return tokens if most is None else F.slice(tokens, 1, most)


def book_line_moves(pgn) -> Column:
    """Tokens of an opening-book line: move numbers removed, split on white space."""
    text = F.regexp_replace(_col(pgn), BOOK_MOVE_NUMBER, "")
    return F.regexp_extract_all(text, F.lit(TOKEN), 1)


def eco_tag(pgn) -> Column:
    """First well-formed ECO tag (A-E and two digits), else NULL."""
    return F.nullif(F.regexp_extract(_col(pgn), ECO_TAG, 1), F.lit(""))


def pgn_datetime(pgn, date_tag: str = "Date", time_tag: str = "StartTime") -> Column:
    """Wall-clock date-time from a date tag and a time tag; NULL unless both form a real instant.

    Each tag is found once; the calendar (month length, leap years, hour range)
    is checked by ``try_make_timestamp_ntz``, and the year and second ranges by
    the digits themselves, so no session time zone or parser leniency applies.
    """
    text = _col(pgn)
    d = F.regexp_extract(text, DATE_TAG.format(name=date_tag), 1)
    t = F.regexp_extract(text, TIME_TAG.format(name=time_tag), 1)
    y, mo, day = F.substring(d, 1, 4), F.substring(d, 6, 2), F.substring(d, 9, 2)
    h, mi, sec = F.substring(t, 1, 2), F.substring(t, 4, 2), F.substring(t, 7, 2)
    ok = (d != "") & (t != "") & (y != "0000") & (sec <= F.lit("59")) & (mi <= F.lit("59"))
    value = F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), day.cast("int"), h.cast("int"), mi.cast("int"), sec.cast("int")
    )
    return F.when(ok, value)


def pgn_start(pgn) -> Column:
    return pgn_datetime(pgn, "Date", "StartTime")


def pgn_end(pgn) -> Column:
    return pgn_datetime(pgn, "EndDate", "EndTime")
