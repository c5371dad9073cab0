"""Join strategy selection based on measured table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.operators.joins import no_broadcast
from tallysheet.sources.workspace import save_with_metrics

BROADCAST_BYTES = 16 << 20


def broadcast_if_small(rows: DataFrame, location: str) -> DataFrame:
    """Materialise a table of strings and scalars, and add a broadcast hint only if its measured size is small enough.

    Broadcasting avoids shuffling the other side of the join, often the texts. Above ``BROADCAST_BYTES`` both are shuffled.
    """
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(lengths, F.lit(8 * (len(rows.columns) + 1)))
    saved_df, metrics = save_with_metrics(
        rows, location, size=F.zeroifnull(F.sum(row_bytes))
    )
    return (
        F.broadcast(saved_df)
        if metrics["size"] <= BROADCAST_BYTES
        else no_broadcast(saved_df)
    )
