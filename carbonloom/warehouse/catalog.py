"""Create, read, append to, rewrite and reset the tables in a warehouse."""

import json
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from carbonloom.operators.keys import join_nullsafe
from carbonloom.plans.report import report_sql
from carbonloom.runtime import (
    ZSTD_WRITE_OPTIONS,
    SPLITTABLE_WRITE_OPTIONS,
    make_folder,
    isolated_commit_options,
    scratch_path,
    get_size_in_bytes,
)
from carbonloom.warehouse import tables
from carbonloom.warehouse.tables import Table

# Session config keys for a table's initial bucket count and the target file size in bytes.
BUCKETS_SETTING = "spark.carbonloom.buckets"
FILE_BYTES_SETTING = "spark.carbonloom.fileBytes"

_METADATA_PROPERTY = "carbonloom.notes"

# Spark's input splits are at least 4 MB, so compressing smaller loads would cut read parallelism.
_ZSTD_MIN_BYTES = 2**24


def build_audit_columns(at: datetime | None = None) -> dict[str, Column]:
    """Return ``created`` and ``modified`` columns for new rows, set to ``at`` (default: now)."""
    timestamp = lit(at or datetime.now(UTC))
    return {"created": timestamp, "modified": timestamp}


def _get_staging_table(table: Table) -> Table:
    """Return the staging table that a rewrite populates before swapping it in."""
    return replace(table, name=f"{table.name}_next")


def _format_partition_spec(partition: Mapping[str, str]) -> str:
    return f"PARTITION ({', '.join(f'{name} = {value!r}' for name, value in partition.items())})"


class Warehouse:
    """Manages the ``<name>_bronze``, ``<name>_silver`` and ``<name>_gold`` databases.

    Each table has its own directory under ``location``, by default inside the session's warehouse
    directory. Data files are never deleted: truncating, resetting or rewriting a table points it to
    a new directory. Concurrent writes to the same table are not supported.

    Bucketed tables start with ``buckets`` buckets and are rebucketed when a load would outgrow
    them, to about one bucket per ``file_bytes``. Both values default to the session config and are
    independent of the cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str = "carbon",
        location: str | None = None,
        buckets: int | None = None,
        file_bytes: int | None = None,
    ) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"not a plain lower-case identifier: {name!r}")
        self.spark = spark
        self.name = name
        self.location = (
            location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"
        )
        self.buckets = buckets or int(spark.conf.get(BUCKETS_SETTING, "8"))
        self.file_bytes = file_bytes or int(
            spark.conf.get(FILE_BYTES_SETTING, str(2**26))
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty temporary warehouse that lasts for the application's lifetime."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", scratch_path(spark, "warehouse")
        )

    def database(self, layer: str) -> str:
        if layer not in tables.LAYERS:
            raise ValueError(f"unknown layer {layer!r}; choose from {tables.LAYERS}")
        return f"{self.name}_{layer}"

    def qualified(self, table: Table) -> str:
        return f"{self.database(table.layer)}.{table.name}"

    @property
    def report_view(self) -> str:
        return f"{self.database('gold')}.{tables.REPORT_VIEW}"

    def setup(self, *layers: str) -> None:
        """Create missing core tables in ``layers`` (default: all) and, for gold, the view."""
        layers = layers or tables.LAYERS
        self.create(*(table for table in tables.CORE_TABLES if table.layer in layers))
        if "gold" in layers:
            view_sql = report_sql(f"({self._star_join()})")
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.report_view} AS {view_sql}")

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def create(self, *table_defs: Table) -> None:
        """Create missing tables and their databases, or complete an interrupted rewrite."""
        missing = [table for table in table_defs if not self.exists(table)]
        for layer in {table.layer for table in missing}:
            path = f"{self.location}/{layer}"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.database(layer)} LOCATION {path!r}"
            )
        for table in missing:
            if self.exists(_get_staging_table(table)):
                self._alter(
                    _get_staging_table(table), f"RENAME TO {self.qualified(table)}"
                )
            else:
                self._define(table, self.buckets)

    def empty(self, table: Table) -> None:
        """Truncate a table, keeping its definition. Its ids restart at 1."""
        self.keep_notes(table, {})
        self.forget_partitions(table, self.partitions(table))
        self._alter(table, f"SET LOCATION {self._new_folder(table)!r}")

    def truncate(self, layer: str) -> None:
        """Truncate all tables in a layer."""
        for table in self._stored_tables(layer):
            self.empty(table)

    def reset(self, layer: str) -> None:
        """Drop all existing tables in a layer and rerun its setup."""
        if layer == "gold" and self.spark.catalog.tableExists(self.report_view):
            self.spark.sql(f"DROP VIEW {self.report_view}")
        for table in self._stored_tables(layer):
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self.setup(layer)

    def read(self, table: Table, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read a table, refreshing it first so that writes from other sessions are visible.

        If ``load_ids`` is given, read only those loads, which must be consecutive.
        """
        self.spark.catalog.refreshTable(self.qualified(table))
        clause = ""
        if load_ids is not None:
            clause = (
                f"WHERE load_id BETWEEN '{load_ids[0]}' AND '{load_ids[-1]}'"
                if load_ids
                else "LIMIT 0"
            )
        columns = ", ".join(table.types)
        return self.spark.sql(f"SELECT {columns} FROM {self.qualified(table)} {clause}")

    def facts(self, after: int | None = None) -> DataFrame:
        """Return the facts joined to their dimensions for region, country, sector and year.

        If ``after`` is given, return only facts with a higher id; older load partitions are pruned.
        """
        self._refresh_star()
        id_filter = (
            ""
            if after is None
            else f" WHERE last_id > {after:d} AND fact_id > {after:d}"
        )
        return self.spark.sql(self._star_join() + id_filter)

    def report(self) -> DataFrame:
        """Read the reporting view."""
        self._refresh_star()
        return self.spark.table(self.report_view)

    def files(self, table: Table) -> DataFrame:
        """Return ``load_id`` (if any), ``file_path`` and ``file_size`` for each non-empty file."""
        self.spark.catalog.refreshTable(self.qualified(table))
        load_id_expr = "load_id" if table.by_load else "'' AS load_id"
        df = self.spark.table(self.qualified(table))
        return df.selectExpr(
            load_id_expr, "_metadata.file_path", "_metadata.file_size"
        ).distinct()

    def partitions(self, table: Table) -> list[dict[str, str]]:
        """List a table's partitions from the catalog without scanning any data."""
        if not table.partitioned_by and not table.by_load:
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return [
            dict(part.split("=", 1) for part in row.partition.split("/"))
            for row in rows
        ]

    def loads(self, table: Table) -> list[str]:
        """Return a table's load ids since its last rewrite, oldest first."""
        return sorted(partition["load_id"] for partition in self.partitions(table))

    def last_id(self, table: Table) -> int:
        """Return the highest ``serial`` id assigned so far, or 0, without scanning any data."""
        return max(
            (int(partition["last_id"]) for partition in self.partitions(table)),
            default=0,
        )

    def bucket_count(self, table: Table) -> int:
        """Return a table's bucket count, or the default for new tables if it is not bucketed."""
        if not table.bucketed:
            return self.buckets
        return int(self._details(table)["num_buckets"])

    def task_count(self, table: Table) -> int:
        """Return the number of tasks for loading a bucketed table; each handles a single bucket.

        A table compacted into a few buckets still gets at least the parallelism of a new table.
        """
        buckets = self.bucket_count(table)
        return buckets * math.ceil(self.buckets / buckets)

    def read_by_key(self, table: Table) -> DataFrame:
        """Read a bucketed table into ``task_count`` partitions.

        Shuffles only if the table has fewer buckets than that.
        """
        df = self.read(table)
        num_tasks = self.task_count(table)
        return (
            df
            if num_tasks == self.bucket_count(table)
            else df.repartition(num_tasks, *table.key)
        )

    def notes(self, table: Table) -> dict[str, str | None]:
        """Return the metadata saved on a table by its load job. Truncating the table clears it."""
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(table)}"
        ).collect()
        return json.loads(dict(properties).get(_METADATA_PROPERTY, "{}"))

    def keep_notes(self, table: Table, metadata: Mapping[str, str | None]) -> None:
        """Atomically replace all job metadata on a table."""
        self._alter(
            table,
            f"SET TBLPROPERTIES ('{_METADATA_PROPERTY}' = {json.dumps(metadata)!r})",
        )

    def append(
        self, table: Table, df: DataFrame, last_id: int | None = None
    ) -> list[str]:
        """Append ``df`` by column name. Return the load id, if any, in a list to pass to ``read``.

        Pass ``last_id`` if the highest ``serial`` id in ``df`` is already known.
        An empty DataFrame creates no partition.
        """
        if table.serial and last_id is None:
            last_id = df.agg(F.max(table.serial)).first()[0]
        load_partition = self._next_load(table, last_id or 0)
        self._insert(table, df, load_partition)
        return [load_partition["load_id"]] if load_partition else []

    def insert_absent(self, table: Table, df: DataFrame) -> None:
        """Insert the rows of ``df`` whose key is not yet in the table, using null-safe equality.

        ``df`` must have one row per key. Existing rows are never updated and only their keys are
        read, so the load is idempotent.
        """
        if table.bucketed:
            existing_keys = self.read_by_key(table).select(*table.key)
            repartitioned_df = df.repartition(self.task_count(table), *table.key)
            self.append(
                table,
                repartitioned_df.join(existing_keys, list(table.key), "left_anti"),
            )
        else:
            existing_keys = self.read(table).select(*table.key)
            new_df = join_nullsafe(df, existing_keys, table.key, "left_anti")
            if table.partitioned_by:
                new_df = new_df.hint("rebalance", *table.partitioned_by)
            self.append(table, new_df)

    def rewrite(self, table: Table, df: DataFrame, new_ids: int = 0) -> None:
        """Overwrite a table with ``df``, advancing its last ``serial`` id by ``new_ids``.

        The table moves to a new directory and keeps its job metadata. Incremental readers see all
        rows as new.
        """
        self.create(table)
        last_id = self.last_id(table) + new_ids if table.serial else 0
        buckets = self.bucket_count(table)
        if table.bucketed:
            df = df.repartition(buckets, *table.key)
        with self._succession(table, buckets) as staging_table:
            self._insert(staging_table, df, self._next_load(table, last_id))

    def reshape(self, table: Table, num_files: int, settled: int = 0) -> None:
        """Rewrite a table's rows unchanged into ``num_files`` files, or buckets if it is bucketed.

        For an unbucketed table, the first ``settled`` loads are left in place. The rest are
        compacted into one load that reuses the latest load id, so a bookmark on it stays valid.
        """
        loads = sorted(
            self.partitions(table), key=lambda partition: partition["load_id"]
        )
        df = self.read(table, self.loads(table)[settled:] if settled else None)
        if table.bucketed:
            num_files = min(
                num_files,
                int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            )
            df = df.repartition(num_files, *table.key)
        else:
            # Range partitioning by id enables data skipping on each file's min/max statistics.
            df = df.repartitionByRange(
                num_files, df.columns[0], xxhash64(*df.columns[:2])
            )
        with self._succession(table, num_files) as staging_table:
            for partition_spec in map(_format_partition_spec, loads[:settled]):
                path = self._details(table, partition_spec)["location"]
                self._alter(staging_table, f"ADD {partition_spec} LOCATION {path!r}")
            self._insert(
                staging_table, df, loads[-1] if loads else self._next_load(table, 0)
            )

    def files_for(self, batch_df: DataFrame) -> int:
        """Estimate the number of output files needed for a materialized ``batch_df``."""
        return max(1, math.ceil(get_size_in_bytes(batch_df) / self.file_bytes))

    def make_room(self, table: Table, batch_df: DataFrame) -> None:
        """Rebucket a table if the materialized ``batch_df`` needs more than twice its buckets.

        The bucket count at least doubles each time, so a growing table is rarely rewritten.
        """
        required_buckets = self.files_for(batch_df)
        if required_buckets > 2 and required_buckets > 2 * self.bucket_count(table):
            self.reshape(table, required_buckets)

    def forget_partitions(
        self, table: Table, partitions: Sequence[Mapping[str, str]]
    ) -> None:
        """Drop the given ``partitions`` of a table from the catalog."""
        for partition in partitions:
            self._alter(table, f"DROP {_format_partition_spec(partition)}")

    def _details(self, table: Table, partition_spec: str = "") -> dict:
        [row] = self.spark.sql(
            f"DESC EXTENDED {self.qualified(table)} {partition_spec} AS JSON"
        ).collect()
        return json.loads(row[0])

    def _next_load(self, table: Table, last_id: int) -> dict[str, str]:
        if not table.by_load:
            return {}
        loads = self.partitions(table)
        load_number = (
            max((int(load["load_id"].split("-")[0]) for load in loads), default=0) + 1
        )
        partition = {"load_id": f"{load_number:010d}-{uuid.uuid4().hex[:12]}"}
        if not table.serial:
            return partition
        return partition | {
            "last_id": str(max(0, last_id, *(int(load["last_id"]) for load in loads)))
        }

    def _insert(self, table: Table, df: DataFrame, load: Mapping[str, str]) -> None:
        options = isolated_commit_options()
        if get_size_in_bytes(df) >= _ZSTD_MIN_BYTES:
            options |= ZSTD_WRITE_OPTIONS
        if table.layer == "bronze":
            options |= SPLITTABLE_WRITE_OPTIONS
        options_sql = ", ".join(
            f"'{name}' = '{value}'" for name, value in options.items()
        )
        load_exprs = (
            f"{dtype}('{load[name]}') AS {name}"
            for name, dtype in table.load_types.items()
        )
        df.sparkSession.sql(
            f"INSERT INTO {self.qualified(table)} WITH ({options_sql})"
            f" BY NAME SELECT {', '.join([*table.types, *load_exprs])} FROM {{rows}}",
            rows=df,
        )

    @contextmanager
    def _succession(self, table: Table, buckets: int) -> Iterator[Table]:
        """Yield an empty staging table that replaces ``table`` if the block succeeds.

        The original is dropped only after the staging table is complete, so ``create`` can always
        recover from an interruption.
        """
        staging_table = _get_staging_table(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(staging_table)}")
        self._define(staging_table, buckets)
        if metadata := self.notes(table):
            self.keep_notes(staging_table, metadata)
        yield staging_table
        self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self._alter(staging_table, f"RENAME TO {self.qualified(table)}")

    def _alter(self, table: Table, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} {clause}")

    def _define(self, table: Table, buckets: int) -> None:
        columns = ", ".join(map(" ".join, (table.types | table.load_types).items()))
        layout = ""
        if partition_columns := [*table.partitioned_by, *table.load_types]:
            layout += f" PARTITIONED BY ({', '.join(partition_columns)})"
        if table.bucketed:
            key = table.key[0]
            layout += (
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets:d} BUCKETS"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns})"
            f" USING parquet{layout} LOCATION {self._new_folder(table)!r}"
        )

    def _new_folder(self, table: Table) -> str:
        database = self.spark.catalog.getDatabase(self.database(table.layer))
        base_name = table.name.removesuffix("_next")
        return make_folder(self.spark.sparkContext, database.locationUri, base_name)

    def _stored_tables(self, layer: str) -> list[Table]:
        """List a layer's existing tables, including staging tables.

        Dependent tables come first, so an interrupted reset leaves no dangling references.
        """
        database = self.database(layer)
        return [
            candidate
            for table in reversed(tables.ALL_TABLES)
            if self.database(table.layer) == database
            for candidate in (_get_staging_table(table), table)
            if self.exists(candidate)
        ]

    def _star_join(self) -> str:
        joins = " ".join(
            f"JOIN {self.qualified(dimension)} USING ({dimension.name}_id)"
            for dimension in tables.DIMENSIONS.values()
        )
        fact_columns = ", ".join(f"fact.{name}" for name in tables.FACT.types)
        return (
            f"SELECT {fact_columns}, region_code, country_name, sector_name, year"
            f" FROM {self.qualified(tables.FACT)} AS fact {joins}"
        )

    def _refresh_star(self) -> None:
        for table in (tables.FACT, *tables.DIMENSIONS.values()):
            self.spark.catalog.refreshTable(self.qualified(table))
