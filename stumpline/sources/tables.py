"""Named, versioned Parquet tables with atomic overwrites.

Each version is written to a new subfolder and then committed by adding a numbered manifest to
``_versions``. A failed write therefore leaves the table unchanged, and in-flight readers can keep
reading the previous version's files.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stumpline.session import run_concurrently
from stumpline.sources.storage import (
    glob_paths,
    new_folder,
    register_cleanup,
    qualified_path,
    read_text_file,
    write_text_atomic,
)

# Rows are unsorted, so lookups by match id need a Bloom filter to skip row groups.
ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def quote_identifier(*parts: str) -> str:
    """Build a backtick-quoted multipart SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _list_version_files(spark: SparkSession, path: str) -> list[str]:
    return glob_paths(spark, f"{path}/_versions/*.json")


def _current(spark: SparkSession, path: str) -> tuple[str, StructType] | None:
    """Return the subfolder and schema of the table's current version, if it has one."""
    if not (manifest_paths := _list_version_files(spark, path)):
        return None
    manifest = json.loads(read_text_file(spark, manifest_paths[-1]))
    return manifest["subfolder"], StructType.fromJson(manifest["schema"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table, or a plain Parquet file or folder."""
    if (current := _current(spark, path)) is None:
        return spark.read.parquet(path)
    subfolder, schema = current
    return spark.read.schema(schema).parquet(f"{path}/{subfolder}")


@dataclass(frozen=True)
class Warehouse:
    """A folder with one subfolder per table, optionally registered in a catalog namespace."""

    spark: SparkSession
    folder: str
    namespace: str | None = None

    @classmethod
    def in_namespace(
        cls, spark: SparkSession, namespace: str, folder: str | None = None
    ) -> "Warehouse":
        """Create the namespace if needed and return a warehouse at ``folder`` or its location."""
        statement = f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}"
        if folder:
            folder = qualified_path(spark, folder)
            spark.sql(f"{statement} LOCATION :folder", {"folder": folder})
        else:
            spark.sql(statement)
        folder = (
            folder or spark.catalog.getDatabase(quote_identifier(namespace)).locationUri
        )
        return cls(spark, folder, namespace)

    def path(self, name: str) -> str:
        """Return the root path for a table's versions."""
        return f"{self.folder}/{name}"

    def table_names(self) -> list[str]:
        """List the tables that have a committed version."""
        return sorted(
            {
                manifest_path.split("/")[-3]
                for manifest_path in _list_version_files(self.spark, self.path("*"))
            }
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return read_table(self.spark, self.path(name))

    def draft(self, name: str) -> str:
        """Return a unique data folder path for a table's next version."""
        return f"{self.path(name)}/data-{uuid4().hex}"

    def switch(self, name: str, location: str, schema: StructType) -> DataFrame:
        """Commit a fully written data folder or its subfolder as a new version with ``schema``."""
        manifest_paths = _list_version_files(self.spark, self.path(name))
        version = (
            int(manifest_paths[-1].split("/")[-1].removesuffix(".json")) + 1
            if manifest_paths
            else 0
        )
        manifest = {
            "subfolder": location[len(self.path(name)) + 1 :],
            "schema": schema.jsonValue(),
        }
        write_text_atomic(
            self.spark,
            f"{self.path(name)}/_versions/{version:010d}.json",
            json.dumps(manifest),
        )
        if self.namespace:
            self._enter(name, location, schema)
        return self.spark.read.schema(schema).parquet(location)

    def _enter(self, name: str, location: str, schema: StructType) -> None:
        catalog = self.spark.catalog
        table = quote_identifier(self.namespace, name)
        if catalog.tableExists(table):
            if self.spark.table(table).schema == schema.toNullable():
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION :new", {"new": location}
                )
                return catalog.refreshTable(table)
            self.spark.sql(f"DROP TABLE {table}")
        catalog.createTable(table, location, "parquet", schema.toNullable())

    def enter_tables(self) -> None:
        """Register the stored tables in the namespace, e.g. to populate a new catalog."""
        for name in self.table_names():
            subfolder, schema = _current(self.spark, self.path(name))
            self._enter(name, f"{self.path(name)}/{subfolder}", schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the newly committed version."""
        data_path = self.draft(name)
        df.write.options(**ID_BLOOM_FILTER_OPTIONS).parquet(data_path)
        return self.switch(name, data_path, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def superseded(self) -> list[str]:
        """List the folders of old versions and uncommitted writes, for a retention policy."""
        current_folders = {
            _current(self.spark, self.path(name))[0].split("/")[0]
            for name in self.table_names()
        }
        data_paths = glob_paths(self.spark, f"{self.folder}/*/data-*")
        return [
            data_path
            for data_path in data_paths
            if data_path.split("/")[-1] not in current_folders
        ]


def create_temp_namespace(spark: SparkSession, folder: str | None = None) -> Warehouse:
    """Create a warehouse in a temporary namespace that is dropped during scratch folder cleanup.

    Tables are written to a scratch folder, or to ``folder``, whose files outlive the namespace.
    """
    # Dropping a namespace deletes its location, so never use the caller's folder as the location.
    temp_warehouse = Warehouse.in_namespace(
        spark, f"stumpline_{uuid4().hex}", new_folder(spark, "namespace")
    )
    register_cleanup(
        lambda: spark.sql(f"DROP NAMESPACE {temp_warehouse.namespace} CASCADE")
    )
    return (
        Warehouse(spark, qualified_path(spark, folder), temp_warehouse.namespace)
        if folder
        else temp_warehouse
    )
