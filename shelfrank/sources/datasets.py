"""Dataset readers. A dataset consists of a behaviour log, a user table and an item catalog."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.concurrency import locked_cached_property
from shelfrank.sources import delivery, folders, schemas

# Parquet table names (log, users, catalog) for each dataset in a data directory.
DATASET_TABLES = {
    "training": ("behavior_log", "shoppers", "item_catalog"),
    "serving": ("serving_log", "serving_shoppers", "serving_catalog"),
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and validate it against ``schema``."""
    return schemas.enforce_schema(spark.read.parquet(path), schema, path)


def read_candidate_shards(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read labelled candidates from CSV files with a common header into one DataFrame.

    Columns are selected by name. Four-column files with other column names are read by position.
    """
    schema = schemas.CANDIDATE_SHARD_SCHEMA
    raw_df = spark.read.csv(paths, header=True, enforceSchema=False, mode="FAILFAST")
    if missing_columns := [name for name in schema.names if name not in raw_df.columns]:
        if len(raw_df.columns) != len(schema):
            raise schemas.SchemaMismatch(
                f"{paths}: the header lacks {', '.join(missing_columns)}"
            )
        raw_df = raw_df.toDF(*schema.names)
    return raw_df.select(*(raw_df[field.name].cast(field.dataType) for field in schema))


class Dataset:
    """Lazily loaded log, user and item inputs. Paths ending in ``.csv`` are CSV deliveries."""

    def __init__(
        self, spark: SparkSession, log_path: str, users_path: str, items_path: str
    ):
        self.spark = spark
        self.log_path = log_path
        self.users_path = users_path
        self.items_path = items_path

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, name: str) -> Self:
        """Open the ``training`` or ``serving`` dataset in ``data_dir``.

        Looks for CSV files in the subdirectory ``name``, then in ``data_dir`` itself, and falls
        back to the three Parquet tables.
        """
        file_names = (delivery.EVENT_FILE, delivery.USER_FILE, delivery.ITEM_FILE)
        for csv_dir in (f"{data_dir}/{name}", data_dir):
            if folders.exists(spark, f"{csv_dir}/{delivery.EVENT_FILE}"):
                return cls(
                    spark, *(f"{csv_dir}/{file_name}" for file_name in file_names)
                )
        return cls(
            spark, *(f"{data_dir}/{table}.parquet" for table in DATASET_TABLES[name])
        )

    @locked_cached_property
    def log(self) -> DataFrame:
        """The raw event log, including invalid rows."""
        if not self.log_path.endswith(".csv"):
            return read_table(self.spark, self.log_path, schemas.EVENTS_SCHEMA)
        lines_df = delivery.read_lines(self.spark, self.log_path).drop("place")
        return delivery.parse_lines(lines_df, schemas.EVENTS_SCHEMA).select(
            *schemas.EVENTS_SCHEMA.names
        )

    @locked_cached_property
    def users(self) -> DataFrame:
        """The user table, with one row per user."""
        return self._records(self.users_path, schemas.USERS_SCHEMA)

    @locked_cached_property
    def items(self) -> DataFrame:
        """The item catalog, with one row per item."""
        return self._records(self.items_path, schemas.ITEMS_SCHEMA)

    def check(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Open all three inputs eagerly to fail fast on a schema mismatch."""
        return self.log, self.users, self.items

    def fingerprint(self) -> str:
        """Return a fingerprint that changes with the input files, or is empty if none exist."""
        paths = (self.log_path, self.users_path, self.items_path)
        existing_paths = [path for path in paths if folders.exists(self.spark, path)]
        return "-".join(
            folders.fingerprint(self.spark, path) for path in existing_paths
        )

    def _records(self, path: str, schema: StructType) -> DataFrame:
        if not path.endswith(".csv"):
            return read_table(self.spark, path, schema)
        lines_df = delivery.read_lines(self.spark, path)
        return delivery.get_latest_records(
            delivery.parse_records(lines_df, schema), schema
        )
