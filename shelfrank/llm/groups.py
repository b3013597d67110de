"""Salted joins of group aggregates back to rows, for skew where one key may hold a third of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    explode_outer,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_NUM_SALTS = 32


class SaltedGroups:
    """A skew-tolerant alternative to aggregating ``rows`` over a window partitioned by ``key``.

    Unlike a window, this does not need a whole group in one partition. :meth:`summary` partially
    aggregates before the shuffle. :meth:`attach` joins the result back, spreading each group over
    up to 32 salts by ``spread_by``, with a plan that adaptive query execution can split further.
    A summary row is replicated only for the salts present in its group. Both steps read ``rows``,
    so it should be a plain scan.
    """

    def __init__(self, rows: DataFrame, key: str | list[str], spread_by: str):
        self._key = [key] if isinstance(key, str) else key
        self._rows = rows.withColumn(
            "salt", pmod(xxhash64(spread_by), _NUM_SALTS).cast("int")
        )

    def summary(self, **aggregates: Column) -> DataFrame:
        """Return each group's key, ``aggregates`` and the ``salts`` bitmask for :meth:`attach`."""
        salt_mask = bit_or(expr("shiftleft(1, salt)")).alias("salts")
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self._rows.groupBy(*self._key).agg(salt_mask, *agg_exprs)

    def attach(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``summary``, which may have been filtered or extended, back to the rows."""
        all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
        group_salts = F.filter(all_salts, lambda salt: getbit("salts", salt) == 1)
        salted_summary = summary.withColumn("salt", explode_outer(group_salts)).drop(
            "salts"
        )
        return self._rows.join(salted_summary, [*self._key, "salt"], how).drop("salt")
