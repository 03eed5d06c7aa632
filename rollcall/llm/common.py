"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import intermediate_dir, new_work_dir

# A word for size counts: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives the optimizer the
    table's real size, so that it broadcasts only what is small.  The folder goes with
    the others of an ``intermediate_tables`` block unless it is ``lasting``.
    """
    path = (new_work_dir if lasting else intermediate_dir)(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def named(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole row as struct ``row`` plus working columns, which so cannot clash with it."""
    return df.select(F.struct(*map(named, df.columns)).alias("row"), *[c.alias(n) for n, c in columns.items()])


def unpacked(df: DataFrame, columns: list[str], *new: str) -> DataFrame:
    """Undo ``packed`` and add the working columns ``new``; they replace row columns of their name."""
    taken = {n.lower() for n in new}
    return df.select(*[F.col("row")[c].alias(c) for c in columns if c.lower() not in taken], *map(named, new))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*values: Column) -> Column:
    """A number in [0, 1) that depends on ``values`` alone, so reruns and retried tasks agree."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by their first column, a long, so that no group is cut."""
    waiting: list[pa.RecordBatch] = []  # of the last group, which may go on
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if waiting and (cut or waiting[0].column(0)[0].as_py() != keys[-1]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def vector_rows(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; missing last components are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def best_matches(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query: highest score, then smallest id."""
    query, ids, scores = map(np.concatenate, zip(*found))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]][:len(query)])
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
    return query[rank < k], ids[rank < k], scores[rank < k]
