"""Incremental upserts into stored tables. After the initial load, only changes are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stumpline.algorithms.joins import flag_possible_matches
from stumpline.operators.feed import (
    apply_feed_messages,
    get_latest_messages,
    deduplicated_innings_totals,
)
from stumpline.operators.repeats import count_delivery_copies
from stumpline.operators.revisions import revision_changes
from stumpline.plans.ingest import accepted_documents
from stumpline.schema import DELIVERY_KEY, INNINGS_KEY
from stumpline.sources.keyed_table import KeyedTable
from stumpline.sources.storage import Scratch, store
from stumpline.sources.tables import Warehouse


class _Store:
    key: list[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = KeyedTable(spark, folder, self.key)

    def exists(self) -> bool:
        """Return whether the store has been initialised."""
        return self.table.exists()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()


class DocumentStore(_Store):
    """Stored match documents, into which new and corrected files are merged."""

    key = ["id"]

    def start_from(self, documents: DataFrame) -> None:
        """Overwrite the store with the given documents."""
        self.table.overwrite(documents)

    def merge(self, files: DataFrame) -> DataFrame:
        """Upsert each accepted document, replacing all stored documents with the same id.

        Returns each merged id with its ``action``, 'updated' or 'inserted'. Unreadable files and
        duplicate ids are written to reports/quarantine in the store's folder.
        """
        reports = Warehouse(self.spark, f"{self.table.path}/reports")
        existing_ids = (
            self.read().select("id", lit("updated").alias("action")).distinct()
        )
        with accepted_documents(files, reports) as staged:
            actions = (
                staged.select("id")
                .join(existing_ids, "id", "left")
                .fillna({"action": "inserted"})
            )
            actions = reports.write("actions", actions)
            self.table.replace(staged)
        return actions


def preview_merge(
    existing: DataFrame, files: DataFrame, reports: Warehouse
) -> DataFrame:
    """Overwrite and return revision_changes, a dry-run diff of files against existing matches."""
    with accepted_documents(files, reports) as staged, Scratch(
        reports.spark, "ids"
    ) as scratch:
        ids = scratch.store(
            staged.select("id").join(existing.select("id").distinct(), "id")
        )
        return reports.write(
            "revision_changes", revision_changes(existing, staged, ids)
        )


class DeliveryStore(_Store):
    """Stored deliveries, to which the scorers' messages are applied.

    Each row records the last message applied to it, and voided deliveries are kept as tombstones.
    A stale message therefore has no effect, even if it arrives in a later merge.
    """

    key = DELIVERY_KEY

    def start_from(self, balls: DataFrame) -> None:
        """Deduplicate the given deliveries and overwrite the store with them."""
        df = balls.withColumns({"msg_id": lit(None).cast("long"), "voided": lit(False)})
        has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in DELIVERY_KEY))
        maybe_duplicate = col("_doubtful") & has_key
        # Only possible duplicates are shuffled. All other rows are written without a shuffle.
        with Scratch(self.spark, "repeats") as scratch:
            duplicate_keys = scratch.store(
                count_delivery_copies(balls).filter("copies > 1").select(*DELIVERY_KEY)
            )
            df = flag_possible_matches(df, duplicate_keys, "_doubtful")
            deduplicated = df.filter(~maybe_duplicate).union(
                df.filter(maybe_duplicate).distinct()
            )
            self.table.overwrite(deduplicated.drop("_doubtful"))

    def merge(self, messages: DataFrame) -> None:
        """Apply the latest message for each delivery, if it is newer than the last one applied."""
        existing = self.table.read()
        applied = existing.filter(col("msg_id").isNotNull())
        updates = (
            get_latest_messages(messages)
            .join(
                applied.select(*DELIVERY_KEY, col("msg_id").alias("applied")),
                DELIVERY_KEY,
                "left",
            )
            .filter(col("applied").isNull() | (col("msg_id") > col("applied")))
        )
        self.table.replace(updates.select(*existing.columns))

    def read(self) -> DataFrame:
        """Return the non-voided deliveries, each with its last applied msg_id (null if none)."""
        return self.table.read().filter(~col("voided")).drop("voided")


class TotalsStore(_Store):
    """Run and wicket totals per innings, refreshed incrementally as deliveries are amended."""

    key = INNINGS_KEY

    def start_from(self, balls: DataFrame) -> None:
        """Overwrite the store with the innings totals of the given deliveries."""
        self.table.overwrite(deduplicated_innings_totals(balls))

    def refresh(self, balls: DataFrame, messages: DataFrame) -> DataFrame:
        """Apply the messages to ``balls`` and recompute the totals of the affected stored innings.

        Pass all messages that ``balls`` does not reflect yet. Returns the affected innings with
        their old and new runs and wickets.
        """
        with Scratch(self.spark, "touched-innings") as scratch:
            old_totals = scratch.store(
                self.read().join(messages.select(*INNINGS_KEY).distinct(), INNINGS_KEY)
            )
            affected_inputs = (
                df.join(old_totals, INNINGS_KEY, "left_semi")
                for df in (balls, messages)
            )
            new_totals = deduplicated_innings_totals(
                apply_feed_messages(*affected_inputs)
            )
            comparison = old_totals.toDF(*INNINGS_KEY, "old_runs", "old_wickets").join(
                new_totals, INNINGS_KEY, "left"
            )
            changes = store(comparison.fillna(0), "changed-innings")
        self.table.replace(changes.select(*new_totals.columns))
        return changes.selectExpr(
            *INNINGS_KEY,
            "old_runs",
            "runs AS new_runs",
            "old_wickets",
            "wickets AS new_wickets",
        )
