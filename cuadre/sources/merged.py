"""A merge-on-read Parquet table whose merge cost scales with the batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.operators.joins import skew_join
from cuadre.sources.files import Folder, RecordLog
from cuadre.sources.lake import Lake, create_empty_df

CombineFn = Callable[[DataFrame], DataFrame]

_KEY_BUCKETS = 4096
_MAX_KEY_RANGES = 32


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. Use as ``combine`` when batches only contain new keys."""
    return rows


@dataclass(frozen=True)
class Part:
    """A stored batch: its directory name, row count and DataFrame."""

    name: str
    size: int
    rows: DataFrame


class MergedTable:
    """A single-writer keyed table that adds atomic upserts on top of plain Parquet.

    ``combine`` reduces rows with the same key to one, such as the latest or their sum, and must
    be associative and commutative. Each batch is written as a new part and immediately compacted
    with earlier parts of up to twice its size. A small batch therefore never rewrites a large
    table, and readers only have to combine O(log n) parts.

    A small version file, written last, lists the active parts. An interrupted merge therefore
    leaves the table unchanged, and no file is overwritten while it is being read.

    With an integer ``lookup_key``, parts are range-partitioned by that key for ``read_matching``.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: StructType,
        combine: CombineFn,
        lookup_key: str | None = None,
    ):
        self.name = name
        self._spark = lake.spark
        self._path = lake.path(name)
        self._schema = schema.toNullable()
        self._combine = combine
        self._key = lookup_key
        self._log = _open_version_log(lake, name)

    @property
    def mark(self) -> str | None:
        """The input high-water mark recorded by the last merge."""
        return self._log.latest["mark"] if self._log.latest else None

    def read(self) -> DataFrame:
        """Read the full table, combining its active parts."""
        parts = _get_active_parts(self._log)
        df = self._read(parts)
        return df if len(parts) <= 1 else self._combine(df).to(self._schema)

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose lookup key is in ``rows``, skipping files by key range."""
        parts = _get_active_parts(self._log)
        keys_df = rows.select(self._key).dropna()
        if not parts:
            return self.read()
        stored_df = self._read(parts).where(_build_key_range_filter(keys_df, self._key))
        return self._combine(
            skew_join(stored_df, keys_df.distinct(), self._key, "left_semi")
        )

    def merge(self, changes_df: DataFrame, mark: str | None = None) -> None:
        """Merge a batch that has one row per key.

        ``mark`` is committed atomically with the rows, so after a failure the caller can tell
        whether its batch was committed.
        """
        self.commit(self.stage(changes_df), mark)

    def stage(self, changes_df: DataFrame) -> Part:
        """Write a batch without committing it. This is the first phase of ``merge``."""
        name, observation = uuid4().hex, Observation()
        df = changes_df.to(self._schema)
        if self._key:
            partitioned_df = df.repartitionByRange(self._key, F.xxhash64(*df.columns))
            df = partitioned_df.sortWithinPartitions(self._key)
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{self._path}/{name}"
        )
        return Part(name, observation.get["rows"], self._read([name]))

    def staged(self, name: str) -> Part:
        """Load a batch staged by an earlier run."""
        df = self._read([name])
        return Part(name, df.count(), df)

    def commit(self, batch: Part, mark: str | None = None) -> None:
        """Commit a staged batch, compacting as needed. This is the second phase of ``merge``."""
        parts = dict(_get_active_parts(self._log))
        parts_to_compact = {batch.name: batch.size}
        while parts and next(reversed(parts.values())) <= 2 * sum(
            parts_to_compact.values()
        ):
            parts_to_compact.update([parts.popitem()])
        if len(parts_to_compact) > 1:
            batch = self.stage(self._combine(self._read(parts_to_compact)))
        if batch.size:
            parts[batch.name] = batch.size
        self._log.append({"mark": mark, "parts": parts})

    def _read(self, parts: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{part}" for part in parts]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


def list_superseded_paths(lake: Lake, name: str) -> list[str]:
    """List a merged table's unreferenced directories for cleanup.

    Call this only while the table has no active writer.
    """
    active_parts = _get_active_parts(_open_version_log(lake, name))
    folders = Folder(lake.spark, lake.path(name)).names()
    return [
        lake.path(f"{name}/{folder}")
        for folder in folders
        if folder not in active_parts
    ]


def _open_version_log(lake: Lake, name: str) -> RecordLog:
    return RecordLog(lake.spark, lake.path(f"{name}/_versions"))


def _get_active_parts(log: RecordLog) -> dict[str, int]:
    """Return the row count of each active part by directory name, oldest first."""
    return log.latest["parts"] if log.latest else {}


def _build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges that cover all keys and exclude the widest gaps."""
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, ((max_key - min_key) // _KEY_BUCKETS).bit_length())
    ranges = sorted(
        row[1:] for row in keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    slices = pairwise([0, *sorted(indices_by_gap[: _MAX_KEY_RANGES - 1]), len(ranges)])
    return reduce(
        or_,
        (
            F.col(key).between(ranges[start][0], ranges[end - 1][1])
            for start, end in slices
        ),
    )
