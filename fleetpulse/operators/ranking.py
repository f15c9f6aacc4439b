"""Top-k and preview queries over the layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F


def top_services(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` metric rows of the newest days with the most vehicles, ranked 1..n.

    Order: day descending, vehicles descending, line ascending with NULL last,
    period ascending. ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each
    task keeps its own top ``n`` and only those reach the final merge.
    """
    order = [
        F.col("data").desc_nulls_last(),
        F.col("qtd_veiculos").desc_nulls_last(),
        F.col("linha").asc_nulls_last(),
        F.col("periodo_dia").asc_nulls_last(),
    ]
    top = metrics.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "data",
        "linha",
        "periodo_dia",
        "qtd_veiculos",
    )


def preview_keys(df: DataFrame, keys: Sequence[str], n: int = 10) -> list[Row]:
    """Up to ``n`` distinct keys of ``df``, from as few of its first files as hold them.

    A key may repeat, so more rows are taken until there are enough keys or no more rows.
    """
    size = 10 * n
    while True:
        rows = df.select(*keys).take(size)
        found = list(dict.fromkeys(rows))
        if len(found) >= n or len(rows) < size:
            return found[:n]
        size *= 10
