"""Type 1 slowly changing tables: one current row per key, no history.

A merge unions the stored rows with the incoming ones and keeps, per key, the first row under a
ranking: the highest sequence (nulls lowest) when the table has one, then the latest arrival.
Stored rows keep their arrival columns, so replaying an old batch cannot displace a newer row,
and merging the same batch twice changes nothing. On a full tie the incoming row wins, so a
re-delivered row refreshes values that were derived from other tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.latest import FILE_NAME, FILE_TIME, as_text, latest_per_key

INCOMING = "_incoming"


def type1_order(
    df: DataFrame,
    sequence: Sequence[Column] = (),
    tie_break_text: Sequence[str] = (),
) -> list[Column]:
    """Ranking of a type 1 merge: sequence, arrival, row text, then incoming before stored."""
    order = [c.desc_nulls_last() for c in sequence]
    order += [F.col(FILE_TIME).desc_nulls_last(), F.col(FILE_NAME).desc_nulls_last()]
    order += [c.desc_nulls_last() for c in as_text(df, tie_break_text)]
    if INCOMING in df.columns:
        order.append(F.col(INCOMING).desc())
    return order


def type1_merge(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    sequence: Sequence[Column] = (),
    tie_break_text: Sequence[str] = (),
    seldom_repeated: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ``keys``; both carry the arrival columns.

    Rows with a null key must already be gated out. The result has ``stored``'s rows for keys
    that did not arrive, and for every other key the winner of the ranking. ``seldom_repeated`` is
    that of ``latest_per_key``.
    """
    if stored is None:
        both = incoming
    else:
        both = stored.select(*incoming.columns).withColumn(INCOMING, F.lit(False)).unionByName(
            incoming.withColumn(INCOMING, F.lit(True))
        )
    ranked = latest_per_key(both, keys, type1_order(both, sequence, tie_break_text), seldom_repeated)
    return ranked.drop(INCOMING) if INCOMING in ranked.columns else ranked
