"""Event weights: base weights per behaviour, and time decay.

Weights are stored as scaled integers (*points*) and normalized only for output. Integer sums and
comparisons are exact, so rankings do not depend on the order in which tasks finish.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from shelfrank.functions import clock

BEHAVIORS = ("pv", "fav", "cart", "buy")

# Base weight per behaviour. A purchase ends a search, so it is a weak signal for retrieving new
# items, but it is the strongest signal of interest in the item itself.
RETRIEVAL_WEIGHTS = {"pv": 1, "fav": 2, "cart": 3, "buy": 1}
INTEREST_WEIGHTS = {"pv": 1, "fav": 2, "cart": 3, "buy": 4}


def behavior_weight(weights: Mapping[str, int] = RETRIEVAL_WEIGHTS) -> Column:
    """Return the base weight of a row's ``behavior``, before time decay."""
    cases = [
        when(col("behavior") == behavior, weight)
        for behavior, weight in weights.items()
    ]
    return coalesce(*cases).cast("long")


@dataclass(frozen=True)
class DecayRamp:
    """Linear time decay: 0 in the first hour of ``first_day``, 1 two days after ``last_day``."""

    first_day: int
    last_day: int

    @classmethod
    def over(cls, days: Collection[int]) -> "DecayRamp":
        """Create a ramp from the earliest to the latest of ``days``."""
        return cls(min(days, default=0), max(days, default=0))

    def points(self, weights: Mapping[str, int] = RETRIEVAL_WEIGHTS) -> Column:
        """Return a row's base weight times the hours from the start of ``first_day`` to ``ts``."""
        return behavior_weight(weights) * (
            clock.log_hour() - clock.HOURS_PER_DAY * self.first_day
        )

    def weight(self, points: Column) -> Column:
        """Normalize points, or a sum of points, to a decayed weight."""
        return points / (clock.HOURS_PER_DAY * (self.last_day - self.first_day + 2))


# Ramp over a complete log, for jobs that cannot know in advance which days the data covers.
FULL_RAMP = DecayRamp(0, clock.LOG_DAYS - 1)


def reciprocal_points(target_day: int) -> Column:
    """Return points proportional to base weight / days before ``target_day``, for earlier rows."""
    common_multiple = math.lcm(*range(1, target_day + 1))
    decay_factor = try_divide(lit(common_multiple), target_day - clock.day())
    return behavior_weight() * decay_factor.cast("long")
