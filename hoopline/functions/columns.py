"""Column expressions for identifiers, clocks, minutes and dates.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAME_ID_WIDTH = 10
REGULATION_PERIODS = 4
PERIOD_TENTHS = 7200  # a 12-minute period in tenths of a second
OVERTIME_TENTHS = 3000  # a 5-minute overtime in tenths of a second


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_game_id(c) -> Column:
    """Left-pad with '0' to ten characters; longer values are never cut."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(GAME_ID_WIDTH)), "0")


def season_type_digit(padded_game_id) -> Column:
    """Third character of a padded game ID: 1 pre season, 2 regular, 4 playoffs."""
    return F.substring(_col(padded_game_id), 3, 1)


SEASON_TYPE_NAMES = {"1": "Pre Season", "2": "Regular Season", "4": "Playoffs"}


def season_type_name(padded_game_id) -> Column:
    digit = season_type_digit(padded_game_id)
    expr = F.lit(None).cast("string")
    for k, v in SEASON_TYPE_NAMES.items():
        expr = F.when(digit == k, F.lit(v)).otherwise(expr)
    return expr


def minutes_played(c) -> Column:
    """'MM:SS' as M + S/60, plain 'M' as M, null stays null."""
    c = _col(c)
    first = F.split_part(c, F.lit(":"), F.lit(1)).try_cast("double")
    second = F.split_part(c, F.lit(":"), F.lit(2)).try_cast("double")
    return F.when(c.contains(":"), first + second / 60.0).otherwise(c.try_cast("double"))


def text_date(c) -> Column:
    """The date held in the first ten characters of a text column."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def clock_seconds(c) -> Column:
    """Seconds left in the period from 'M:SS'."""
    c = _col(c)
    mins = F.split_part(c, F.lit(":"), F.lit(1)).try_cast("bigint")
    secs = F.split_part(c, F.lit(":"), F.lit(2)).try_cast("bigint")
    return mins * 60 + secs


def elapsed_tenths(period, clock) -> Column:
    """Elapsed game time in tenths of a second at a period and game clock."""
    p = _col(period)
    r = clock_seconds(clock)
    regulation = (p - 1) * PERIOD_TENTHS + PERIOD_TENTHS - 10 * r
    overtime = (
        REGULATION_PERIODS * PERIOD_TENTHS + (p - 5) * OVERTIME_TENTHS + OVERTIME_TENTHS - 10 * r
    )
    return F.when(p <= REGULATION_PERIODS, regulation).otherwise(overtime)


def is_home_matchup(c) -> Column:
    return _col(c).contains(" vs. ")


def is_road_matchup(c) -> Column:
    return _col(c).contains(" @ ")
