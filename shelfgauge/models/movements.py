"""Monthly log changes for the models, clamped to limit the effect of data errors."""

from pyspark.sql import Column
from pyspark.sql.functions import log, when

from shelfgauge.functions.rounding import clamp

# A monthly log change of greater magnitude is treated as a data error.
MAX_CHANGE = 0.2


def clamp_log_change(change: Column) -> Column:
    """Clamp a log change to ``[-MAX_CHANGE, MAX_CHANGE]``."""
    return clamp(change, -MAX_CHANGE, MAX_CHANGE)


def log_change(before: Column, after: Column) -> Column:
    """Return the clamped log change between two values, or null unless both are positive."""
    ratio = when(
        (before > 0) & (after > 0), after.cast("double") / before.cast("double")
    )
    return clamp_log_change(log(ratio))
