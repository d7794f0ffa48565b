"""Dense surrogate ids without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.util import broadcast_if_small
from flightmart.session import stored


def assign_flight_ids(flights: DataFrame) -> DataFrame:
    """Add ``flight_id`` taking every value 1..N exactly once.

    The rows are written once to the shared folder, which fixes their places:
    each row's id is its position in its file plus the rows of all earlier
    files.  Nothing is sorted or shuffled but the counts, one row per file.
    A rerun gives the same set of ids; which row gets which is open.  Select
    the columns that are needed first, as all of them are written.
    """
    placed = stored(flights, "unnumbered").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_size"))
    # The running total runs over one row per file, so one task is enough.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_file").alias("_of"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    numbered = placed.join(broadcast_if_small(offsets), F.col("_file") == F.col("_of"))
    return numbered.select((F.col("_offset") + F.col("_row") + 1).cast("bigint").alias("flight_id"), *flights.columns)
