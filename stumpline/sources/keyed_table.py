"""A merge-on-read Parquet table that supports upserts by key without a full rewrite."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, lit, pmod

from stumpline.algorithms.joins import flag_possible_matches, join_grouped
from stumpline.sources.storage import MARK_COMPLETION, glob_paths, remove_own_folder

# Number of change sets in a tier that are compacted into one change set in the next tier.
MERGE_FACTOR = 16

_SHARDS = 1 << 16
_PART_NAME = re.compile(r".*/(\d+)-(?:changes|(snapshot)|since-(\d+))")


class _Part(NamedTuple):
    """A subfolder covering versions ``first`` through ``last``. For snapshots, ``first`` is -1."""

    last: int
    first: int
    path: str


def _null_safe_join_conditions(join_keys: Sequence[str]) -> list[Column]:
    return [col(f"mine.{name}").eqNullSafe(col(f"other.{name}")) for name in join_keys]


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality."""
    return left_df.alias("mine").join(
        right_df.alias("other"), _null_safe_join_conditions(join_keys), how
    )


def _filter_unchanged_rows(
    snapshot_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return snapshot rows whose key has no changes, shuffling only the possible matches."""
    # Changes with a new leading key value supersede nothing and would only saturate the filter.
    keys_df = _null_safe_join(
        changes_df.select(*key),
        snapshot_df.select(key[0]).distinct(),
        key[:1],
        "left_semi",
    )
    flagged_df = flag_possible_matches(snapshot_df, keys_df, "_doubtful")
    changed_df = keys_df.distinct().withColumn("_changed", lit(True)).alias("other")
    # Spark may push an anti join below the filter, but leaves an outer join in place.
    joined_df = join_grouped(
        flagged_df.filter("_doubtful").alias("mine"),
        changed_df,
        _null_safe_join_conditions(key),
        "left",
    )
    unmatched_df = joined_df.filter(col("_changed").isNull()).select("mine.*")
    return flagged_df.filter("NOT _doubtful").union(unmatched_df).drop("_doubtful")


class KeyedTable:
    """A table stored as a snapshot plus subsequent change sets, each in a versioned subfolder.

    Write cost is proportional to the number of changed rows. Tiered compaction keeps the number of
    change sets per read logarithmic in the number of writes. Compacted rows are sorted by a hash of
    the first key column, which enables data skipping on lookups.

    A subfolder becomes visible only once it has a ``_SUCCESS`` marker, so an interrupted write
    leaves the table unchanged. A key may have multiple rows, which are always replaced together.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark, self.path, self.key = spark, path, key
        self._made: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current().drop("_shard")

    def look_up(self, keys_df: DataFrame, added: int | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the leading key columns.

        ``added`` may specify a version that inserted only new keys, all matching ``keys_df``. If it
        is the latest change set, its rows are returned directly and only earlier rows are joined.
        """
        shard_list = array_join(collect_set(self._shard().cast("string")), ",")
        shards = keys_df.agg(shard_list).first()[0]
        condition = f"_shard IN ({shards or 'NULL'})"
        added_parts = [
            part for part in self._live_parts()[-1:] if part.first == part.last == added
        ]
        if not added_parts:
            df = self._current(condition).drop("_shard")
            return _null_safe_join(df, keys_df, keys_df.columns, "left_semi")
        added_df = (
            self._open(added_parts).filter("_present").drop("_present", "_version")
        )
        previous_table = _TableBeforeVersion(self, added)
        df = (
            previous_table._current(condition)
            if previous_table.exists()
            else added_df.limit(0)
        )
        return added_df.unionByName(
            _null_safe_join(df, keys_df, keys_df.columns, "left_semi")
        ).drop("_shard")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(
            df.withColumn("_shard", self._shard()), self._next_version(), "snapshot"
        )

    def replace(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and return the written rows.

        Existing rows for keys in ``cleared`` are deleted even if ``df`` has no replacements.
        Streaming jobs pass their batch id as ``version`` to make retries idempotent.
        """
        version = self._next_version() if version is None else version
        changes_df = df.withColumn("_present", lit(True))
        if cleared is not None:
            changes_df = changes_df.unionByName(
                cleared.select(*self.key), allowMissingColumns=True
            )
        changes_df = changes_df.withColumns(
            {"_version": lit(version).cast("long"), "_shard": self._shard()}
        )
        written_df = self._write(changes_df, version, "changes")
        self._merge_tier(version)
        return written_df.filter("_present").select(*df.columns)

    def compact(self) -> list[str]:
        """Compact all change sets into a snapshot.

        Returns the superseded subfolders, which are left in place for in-flight readers.
        """
        parts = self._live_parts()
        if parts and parts[-1].first >= 0:
            self._write(
                self._current().orderBy("_shard", *self.key), parts[-1].last, "snapshot"
            )
        return self._superseded()

    def _shard(self) -> Column:
        return pmod(F.hash(self.key[0]), lit(_SHARDS))

    def _parts(self) -> list[_Part]:
        """List the committed parts, oldest first."""
        parts = []
        for marker in glob_paths(self.spark, f"{self.path}/*/_SUCCESS"):
            if name_match := _PART_NAME.fullmatch(marker.rpartition("/")[0]):
                last, snapshot, first = name_match.groups()
                parts.append(
                    _Part(
                        int(last), -1 if snapshot else int(first or last), name_match[0]
                    )
                )
        return sorted(parts)

    def _live_parts(self) -> list[_Part]:
        """Return the minimal set of parts that covers all versions, oldest first."""
        live_parts: list[_Part] = []
        for part in sorted(self._parts(), key=lambda part: (part.first, -part.last)):
            if not live_parts or part.last > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def _superseded(self) -> list[str]:
        live_parts = self._live_parts()
        return [
            part.path
            for part in self._parts()
            if part not in live_parts and part.last <= live_parts[-1].last
        ]

    def _next_version(self) -> int:
        return max((part.last for part in self._parts()), default=-1) + 1

    def _write(self, df: DataFrame, version: int, suffix: str) -> DataFrame:
        name = f"{version:010d}-{suffix}"
        df.write.options(**MARK_COMPLETION).parquet(
            f"{self.path}/{name}", mode="overwrite"
        )
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def _merge_tier(self, version: int) -> None:
        """Compact a tier's change sets if ``version`` completes that tier.

        First deletes parts written by this instance that an earlier compaction superseded. This
        gives readers a grace period of ``MERGE_FACTOR`` writes.
        """
        span = 1
        while (version + 1) % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        if span == 1:
            return
        parts = [part for part in self._live_parts() if part.first > version - span]
        if len(parts) < 2:
            return
        for name in self._made & {
            path.rpartition("/")[2] for path in self._superseded()
        }:
            remove_own_folder(self.spark, f"{self.path}/{name}")
            self._made.remove(name)
        merged_df = self._newest(self._open(parts)).orderBy("_shard", *self.key)
        self._write(merged_df, version, f"since-{parts[0].first}")

    def _open(self, parts: list[_Part]) -> DataFrame:
        return self.spark.read.parquet(*(part.path for part in parts))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key, including tombstones."""
        versions_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        return _null_safe_join(
            changes_df, versions_df, [*self.key, "_version"], "left_semi"
        )

    def _current(self, condition: str = "true") -> DataFrame:
        """Return the current rows for keys that satisfy ``condition``."""
        parts = self._live_parts()
        if not parts:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        snapshot_df = (
            self._open([parts.pop(0)]).filter(condition) if parts[0].first < 0 else None
        )
        if not parts:
            return snapshot_df
        changes_df = self._open(parts).filter(condition)
        latest_df = self._newest(changes_df) if len(parts) > 1 else changes_df
        upserts_df = latest_df.filter("_present").drop("_present", "_version")
        if snapshot_df is None:
            return upserts_df
        return _filter_unchanged_rows(snapshot_df, changes_df, self.key).unionByName(
            upserts_df
        )


class _TableBeforeVersion(KeyedTable):
    """A time-travel view of a table before the given version was written."""

    def __init__(self, table: KeyedTable, version: int):
        super().__init__(table.spark, table.path, table.key)
        self._version = version

    def _parts(self) -> list[_Part]:
        return [part for part in super()._parts() if part.last < self._version]
