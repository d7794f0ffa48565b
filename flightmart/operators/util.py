"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may hold and still be shipped whole to every task; the
# lookups broadcast here (file names with origins, dimension keys) stay under
# about 100 bytes a row, so this caps a broadcast near 25 MB.
BROADCAST_MAX_ROWS = 250_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds ``max_rows`` rows or fewer; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven small.

    Above the bound the hint is left out, so the join shuffles both sides and
    adaptive execution may still split skewed partitions.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def compiled_apart(df: DataFrame) -> DataFrame:
    """The rows of ``df``, with what follows kept out of the code that Spark generates for it.

    Spark joins neighbouring projections into one Java method, and the JVM only interprets methods of
    more than 8,000 bytes.  It never joins them across a ``coalesce``; one to more partitions than
    there are moves no rows.
    """
    return df.coalesce(1 << 20)
