"""Report colours by user experience."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row colours of the snapshot report, keyed by userExperience.
USER_EXPERIENCE_COLORS = {
    "NORMAL": "#90EE90",
    "ERROR": "#FA3B37",
    "SLOW": "#FFFF80",
    "VERY_SLOW": "#FC9C2D",
    "STALL": "#FF69CD",
}


def user_experience_color(experience: Column) -> Column:
    """Exact, case-sensitive lookup; anything else (null too) gives null."""
    result = None
    for label, color in USER_EXPERIENCE_COLORS.items():
        cond = experience == F.lit(label)
        result = F.when(cond, F.lit(color)) if result is None else result.when(cond, F.lit(color))
    return result
