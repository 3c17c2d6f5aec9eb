"""Per-group Arrow work over partitions clustered by key.

``group_map`` hash-partitions rows by the group keys, sorts each partition
by them and walks the sorted Arrow batches once, handing each complete group
to a Python function.  This is the grouped-map pattern of ``applyInArrow``
without a pandas frame per group, which matters when there are many small
groups (one per cluster or hull).  Callers bound group sizes upstream, for
example by building partial results per grid cell first.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kiez.functions.geometry import _arrow_type
from kiez.session import ship_package

TABLE_ROWS = 65_536


def _changes(values: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before."""
    after, before = values.slice(1), values.slice(0, len(values) - 1)
    differs = pc.xor(after.is_null(), before.is_null()).to_numpy(zero_copy_only=False)
    if pa.types.is_struct(values.type):
        return np.any([differs, *map(_changes, values.flatten())], axis=0)
    return differs | pc.fill_null(pc.not_equal(after, before), False).to_numpy(zero_copy_only=False)


def group_map(df: DataFrame, keys: list[str], fn, out_fields: list[T.StructField],
              num_partitions: int | None = None) -> DataFrame:
    """``fn(key_values: tuple, group: pa.Table) -> list[dict] | pa.Table`` per group.

    Each output dict holds values for ``out_fields``, and so do the columns of an
    output table; the key columns are added from the group.  Rows of one group always meet in one call.

    Groups are dealt to ``spark.sql.shuffle.partitions`` tasks unless told otherwise.
    Without a number Spark merges tasks by the bytes they read, but few bytes can hold much work.
    """
    ship_package(df.sparkSession)
    num_partitions = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + out_fields)
    names = [f.name for f in schema.fields]
    types = [_arrow_type(f.dataType) for f in schema.fields]
    part = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)

    def emit(rows):
        cols = [pa.array([r.get(n) for r in rows], type=t) for n, t in zip(names, types)]
        return pa.RecordBatch.from_arrays(cols, names=names)

    def with_keys(key, rows):
        for at in range(0, rows.num_rows, TABLE_ROWS):
            piece = rows.slice(at, TABLE_ROWS).combine_chunks()
            same = pa.array(np.zeros(piece.num_rows, np.int32))
            cols = [pa.array([v], type=t).take(same) for v, t in zip(key, types)]
            cols += [piece.column(n).cast(t).combine_chunks() for n, t in zip(names[len(keys):], types[len(keys):])]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    def groups(batches):
        key, pieces = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            cuts = np.flatnonzero(np.any([_changes(batch.column(k)) for k in keys], axis=0)) + 1
            for s, e in pairwise([0, *cuts.tolist(), batch.num_rows]):
                at = tuple(batch.column(k)[s].as_py() for k in keys)
                # the last group of a batch may continue in the next one
                if pieces and (s or at != key):
                    yield key, pa.Table.from_batches(pieces)
                    pieces = []
                key = at
                pieces.append(batch.slice(s, e - s))
        if pieces:
            yield key, pa.Table.from_batches(pieces)

    def run(batches):
        out_rows = []
        for key, tbl in groups(batches):
            found = fn(key, tbl)
            if isinstance(found, pa.Table):
                yield from with_keys(key, found)
                continue
            for r in found:
                out_rows.append({**dict(zip(keys, key)), **r})
            if len(out_rows) >= 4096:
                yield emit(out_rows)
                out_rows = []
        if out_rows:
            yield emit(out_rows)

    return part.mapInArrow(run, schema)


def column_xy(tbl: pa.Table, x: str = "x", y: str = "y") -> np.ndarray:
    return np.column_stack([tbl.column(x).to_numpy(), tbl.column(y).to_numpy()]).astype(float)
