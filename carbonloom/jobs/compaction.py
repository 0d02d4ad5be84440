"""Compact the small files and partitions that accumulate over repeated loads."""

import math
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame

from carbonloom.operators.keys import aggregate
from carbonloom.runtime import run_concurrently
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.tables import ALL_TABLES, CORE_TABLES, Table


def compact_table(warehouse: Warehouse, table: Table, file_bytes: int) -> None:
    """Rewrite a table into files of about ``file_bytes``, with one bucket per file if bucketed.

    Rows are unchanged and old files are not deleted. The oldest bronze loads are skipped if their
    files are large enough, which avoids rewriting data that has already been compacted.
    """
    agg_exprs = (
        "count(*) AS files",
        "sum(file_size) AS size",
        "max(file_size) AS largest",
    )
    loads = sorted(aggregate(warehouse.files(table), ["load_id"], *agg_exprs).collect())
    candidate_loads = loads
    if table.by_load and not table.bucketed:
        candidate_loads = list(
            dropwhile(lambda load: 2 * load.size >= load.files * file_bytes, loads)
        )
    if not candidate_loads:
        return
    df = warehouse.read(
        table, [load.load_id for load in candidate_loads] if table.by_load else None
    )
    target_file_count = math.ceil(
        sum(load.size for load in candidate_loads) / file_bytes
    )
    if len(df.inputFiles()) > target_file_count or any(
        load.largest > 2 * file_bytes for load in candidate_loads
    ):
        warehouse.reshape(
            table, target_file_count, settled=len(loads) - len(candidate_loads)
        )


def run_compaction(warehouse: Warehouse, file_bytes: int | None = None) -> None:
    """Compact all tables except those whose run or revision partitions must be preserved.

    An incremental job that had processed every load of a table resumes from its bookmark.
    Otherwise it rereads the whole table and skips the rows it has already processed.
    """
    eligible_tables = [
        table
        for table in ALL_TABLES
        if not table.partitioned_by and warehouse.exists(table)
    ]
    compact = partial(
        compact_table, warehouse, file_bytes=file_bytes or warehouse.file_bytes
    )
    run_concurrently(
        warehouse.spark, *(partial(compact, table) for table in eligible_tables)
    )


def count_files(warehouse: Warehouse) -> DataFrame:
    """Return the number of ``files`` in each core table."""
    file_counts = (
        f"('{t.label}', {len(warehouse.read(t).inputFiles())}L)" for t in CORE_TABLES
    )
    return warehouse.spark.sql(
        f"VALUES {', '.join(file_counts)} AS counted (table_name, files)"
    )
