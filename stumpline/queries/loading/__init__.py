"""Queries that load staged files and landed documents into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    to_json,
    transform,
)

from stumpline.functions.variants import as_whole_number, extract_text, try_cast_variant
from stumpline.operators import deliveries as play
from stumpline.operators import headers, inspection
from stumpline.plans import ingest, publish, refresh, views
from stumpline.queries.dataset import (
    documents,
    read_file_archive,
    new_warehouse,
    staging_folder,
)
from stumpline.session import rebind_to_session
from stumpline.sources.documents import parse_variant_documents, parse_files
from stumpline.sources.staging import read_staging
from stumpline.sources.storage import store
from stumpline.sources.tables import create_temp_namespace

_UNDECLARED_EXTRAS = """array<struct<overs: array<struct<deliveries:
    array<struct<extras: struct<byes: variant, penalty: variant>>>>>>>"""


def json_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable staged files and return each document's declared fields as JSON."""
    exploded_documents = posexplode("documents").alias("document_no", "document")
    with staging_folder(spark, data_dir) as staging_dir:
        parsed_df = parse_files(read_staging(spark, staging_dir)).select(
            "file_name", exploded_documents
        )
        return store(parsed_df.withColumn("document", to_json("document")), "scanned")


def infer_schema(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Infer the top-level columns of the staged files whose names start with ``prefix``."""
    files = read_file_archive(spark, data_dir).filter(
        col("file_name").startswith(prefix)
    )
    return rebind_to_session(
        inspection.infer_schema(parse_variant_documents(files)), spark
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that staged files carry but the declared schema would drop."""
    return rebind_to_session(
        inspection.schema_drift(
            parse_variant_documents(read_file_archive(spark, data_dir))
        ),
        spark,
    )


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged file's validation status and quarantine the files that fail."""
    return ingest.validate(
        read_file_archive(spark, data_dir), new_warehouse(spark, "validation")
    )


def raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files into the raw table and summarize each loaded document."""
    with staging_folder(spark, data_dir) as staging_dir:
        raw_df = ingest.load_raw(
            read_staging(spark, staging_dir), new_warehouse(spark, "raw")
        )
    return raw_df.select(
        "id",
        "meta.created",
        "info.season",
        get("info.teams", 0).alias("team1"),
        get("info.teams", 1).alias("team2"),
        coalesce(array_size("innings"), lit(0)).cast("long").alias("n_innings"),
        size(play.all_deliveries(col("innings"))).cast("long").alias("n_deliveries"),
    )


def raw_matches_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files without a schema and extract fields missing from the declared schema."""
    with staging_folder(spark, data_dir) as staging_dir:
        raw_df = ingest.load_lossless(
            read_staging(spark, staging_dir), new_warehouse(spark, "lossless")
        )
    fields = [("meta", "data_version"), ("meta", "revision"), ("info", "overs")]
    extras = play.all_deliveries(try_cast_variant(col("innings"), _UNDECLARED_EXTRAS))[
        "extras"
    ]
    return raw_df.withColumn("extras", array_compact(extras)).select(
        "id",
        *(extract_text(column, f"$.{key}").alias(key) for column, key in fields),
        *(
            play.array_sum(transform(f"extras.{key}", as_whole_number)).alias(key)
            for key in ("byes", "penalty")
        ),
    )


def raw_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of each landed document as a JSON string."""
    return headers.raw_info(documents(spark, data_dir)).withColumn(
        "info", to_json("info")
    )


def raw_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested innings data of each landed document."""
    return play.raw_innings(documents(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight header tables from the landed documents and return the match dimension."""
    tables = refresh.header_tables(documents(spark, data_dir))
    return new_warehouse(spark, "headers").write_all(tables)["match_info"]


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the innings and deliveries tables from the landed documents and return one row per ball."""
    tables = refresh.play_tables(documents(spark, data_dir))
    return new_warehouse(spark, "play").write_all(tables)["deliveries"]


def materialize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all fourteen tables from the staged files in a new namespace and return row counts."""
    with staging_folder(spark, data_dir) as staging_dir:
        tables = refresh.refresh_tables(
            read_staging(spark, staging_dir), create_temp_namespace(spark)
        )
    return publish.summarize_relations(tables, "table_name")


def scorecards_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the scorecards table from the staged files."""
    warehouse = new_warehouse(spark, "scorecards")
    with staging_folder(spark, data_dir) as staging_dir:
        return refresh.build_scorecards(read_staging(spark, staging_dir), warehouse)


def browse_scorecards(
    spark: SparkSession, data_dir: str, **filters: str | int
) -> DataFrame:
    """Refresh a namespace from the staged files and return the scorecard for each menu selection.

    Optionally filter by ``year``, ``event``, ``team1`` and ``team2``.
    """
    warehouse = create_temp_namespace(spark)
    with staging_folder(spark, data_dir) as staging_dir:
        refresh.refresh_namespace(read_staging(spark, staging_dir), warehouse)
    return views.browse(spark, warehouse.namespace, **filters)
