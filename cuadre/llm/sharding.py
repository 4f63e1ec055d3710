"""Consistent hashing of rows to shards using a Maglev lookup table.

Each shard has its own permutation of the slots in a prime-sized table, and shards claim their next
free slot in round-robin order (Eisenbud et al., NSDI 2016). Slot counts differ by at most one
between shards, and adding or removing a shard moves few rows between the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The lookup table is built on the driver and broadcast, so its size is capped.
MAX_TABLE_SIZE = 1_000_003


def make_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], size: int) -> list[str]:
    """Return the shard that owns each slot. The result is independent of the input order."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("give at least one shard, and no name twice")
    if not len(shards) <= size <= MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"the table size must be a prime from {len(shards)} to {MAX_TABLE_SIZE}"
        )
    round_robin = cycle(
        [(shard, _slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    owners: dict[int, str] = {}
    for shard, permutation in islice(round_robin, size):
        owners[next(slot for slot in permutation if slot not in owners)] = shard
    return [owners[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, shards: Sequence[str], key: str = "doc_id", table_size: int = 65_537
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Only ``key`` is read. Rows with equal keys, including duplicate rows, share a slot, as do all
    rows with a null key. Existing ``slot`` or ``shard`` columns are replaced, and all other
    columns pass through. An empty input gives an empty result.
    """
    names = sorted(shards)
    index_by_name = {name: str(index) for index, name in enumerate(names)}
    owners_csv = ",".join(
        index_by_name[owner] for owner in build_lookup_table(shards, table_size)
    )
    lookup = df.sparkSession.tvf.posexplode(F.split(F.lit(owners_csv), ","))
    lookup = lookup.select("pos", F.lit(names)[F.col("col").cast("int")].alias("owner"))
    slot = F.pmod(F.xxhash64(df[key]), F.lit(table_size)).cast("int")
    wrapped = df.select(F.struct("*").alias("row"), slot.alias("pos"))
    joined = wrapped.join(F.broadcast(lookup), "pos")
    row = (
        F.col("row").withField("slot", F.col("pos")).withField("shard", F.col("owner"))
    )
    return joined.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = 65_537,
) -> DataFrame:
    """Write Parquet partitioned by shard to the new folder ``path``, and read it back.

    A shard that is too large for one task, for example due to key skew, is written by several.
    """
    sharded = assign_shards(df, shards, key, table_size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Return the shard's slot permutation. Any stride covers all slots as ``size`` is prime."""
    digest = sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16], "big") % size
    stride = int.from_bytes(digest[16:], "big") % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )
