"""Keep the rows of a large table whose key at least two rows carry.

Most keys of a corpus (signatures, anchors) occur once and need no further
work.  One shuffle finds the others.  To keep it small, a task sends its rows
as arrays, one set of arrays for each bucket of keys.  A key that repeats
within a batch is already known to be shared: one of its rows goes to the key's
bucket, as word to the rest, and the others are spread evenly, so that a key
held by a third of all documents never gathers in one task.

Where a few keys may be taken for equal by mistake, because a check follows,
``short`` halves them: the bucket and 32 bits then stand for the key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.words import mix


def bucket_count(spark: SparkSession) -> int:
    """Buckets of keys: enough to fill all shuffle partitions evenly."""
    return 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(columns: dict[str, str], short: str | None = None) -> str:
    """Schema of the batches that ``pack`` makes of the given column types;
    ``short`` names the key if it is to be halved."""
    types = columns | ({short: "int", "home": "int"} if short else {})
    return ", ".join(["bucket int", *(f"{c} array<{t}>" for c, t in types.items()),
                      "known array<boolean>"])


def pack(key: str, columns: dict[str, np.ndarray], buckets: int,
         short: bool = False) -> pa.RecordBatch:
    """The rows given by ``columns`` as arrays by bucket of ``key`` (int64)."""
    keys = columns[key].view(np.uint64)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    known = np.zeros(len(keys), bool)
    known[order[1:][same]] = True
    spread = np.flatnonzero(known)
    known[order[:-1][same]] = True
    home = (mix(keys + np.uint64(1)) % np.uint64(buckets)).astype(np.int32)
    bucket = home.copy()
    bucket[spread] = mix(spread.astype(np.uint64) + keys[spread]) % np.uint64(buckets)
    if short:  # rows away from their key's bucket name it, counted from 1
        columns = columns | {key: keys.astype(np.uint32).view(np.int32),
                             "home": np.where(bucket == home, 0, home + 1).astype(np.int32)}

    order = np.argsort(bucket, kind="stable")
    ranked = bucket[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][:len(ranked)])
    offsets = pa.array(np.r_[first, len(ranked)].astype(np.int32))
    values = [*columns.values(), known]
    return pa.RecordBatch.from_arrays(
        [pa.array(ranked[first]),
         *(pa.ListArray.from_arrays(offsets, pa.array(v[order])) for v in values)],
        ["bucket", *columns, "known"])


def _keep_shared(batches, key: str, member: str | None, names: list[str], short: bool):
    table = pa.Table.from_batches(batches)
    flat = {c: np.concatenate([x.flatten().to_numpy(zero_copy_only=False)
                               for x in table[c].chunks])
            for c in [*names, "known", *(["home"] if short else [])]}
    if short:
        here = np.repeat(table["bucket"].to_numpy(), pc.list_value_length(table[key]).to_numpy())
        home = np.where(flat["home"] > 0, flat["home"] - 1, here).astype(np.int64)
        flat[key] = home << 32 | flat[key].view(np.uint32).astype(np.int64)
    keys, owner = flat[key], flat[member] if member else None
    order = np.lexsort((owner, keys)) if member else np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][:len(ranked)])
    last = np.r_[first[1:], len(ranked)] - 1
    shared = owner[order[first]] != owner[order[last]] if member else first != last
    stays = flat["known"].astype(bool)
    stays[order] |= np.repeat(shared, last - first + 1)
    return pa.RecordBatch.from_arrays([pa.array(flat[c][stays]) for c in names], names)


def shared_rows(packed: DataFrame, key: str, columns: dict[str, str],
                member: str | None = None, short: bool = False) -> DataFrame:
    """Rows, out of packed ones, whose ``key`` occurs in at least two rows, or
    with at least two values of ``member`` if that column is named.

    The rows of a task are held in its memory; their number is that of all rows
    divided by the number of shuffle partitions, whatever the keys are.
    """
    def in_task(batches):
        if found := [b for b in batches if b.num_rows]:
            yield _keep_shared(found, key, member, list(columns), short)

    return packed.repartition(F.col("bucket")).mapInArrow(
        in_task, ", ".join(f"{c} {t}" for c, t in columns.items()))
