"""Builders for small test inputs. All documents and API calls are synthetic."""

import json
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbonloom.sources.dataset import SCHEMAS

START = datetime(2025, 1, 6, 12, tzinfo=UTC)

COUNTRIES = [
    ("BE", "Belgium"),
    ("CA", "Canada"),
    ("DE", "Germany"),
    ("FR", "France"),
    ("NA", "Namibia"),
    ("US", "United States"),
]


def time_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return make_df(spark, SCHEMAS[name], rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last. Timestamps stay timezone-aware."""
    selected = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in selected.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@contextmanager
def unreadable(files):
    """Temporarily zero out a test's own Parquet files so that any job reading them fails."""
    contents = {
        path: path.read_bytes()
        for path in (Path(f.removeprefix("file:")) for f in files)
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


def factor(id, name="Grid", sector="Energy", region="US", year=2021, **more) -> dict:
    fields = {"id": id, "name": name, "sector": sector, "region": region, "year": year}
    return {"activity_id": f"act-{id}", "unit_type": "Energy", **fields, **more}


def estimate(
    id, co2e=400, region="US", year=2021, value=1000, unit="kWh", co2e_unit="kg"
) -> dict:
    return {
        "co2e": co2e,
        "co2e_unit": co2e_unit,
        "emission_factor": {
            "id": id,
            "activity_id": f"act-{id}",
            "region": region,
            "year": year,
        },
        "activity_data": {"activity_value": value, "activity_unit": unit},
    }


def to_json_text(document) -> str | None:
    return (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )


def bronze(spark: SparkSession, documents, first_id=1, fetched_at=START) -> DataFrame:
    """Create bronze rows with sequential ids. String documents are passed through unchanged."""
    rows = [
        (first_id + n, to_json_text(document), fetched_at)
        for n, document in enumerate(documents)
    ]
    return make_df(
        spark, "bronze_id bigint, raw_data string, fetched_at timestamp", rows
    )


def make_page(size: int, total: int | None, first: int = 0) -> dict:
    results = {"results": [factor(f"f{first + n}") for n in range(size)]}
    return results if total is None else {"total_results": total, **results}


def make_search_call(
    response_id, page_no, body, run=1, sector="Energy", status=200, version="20.20"
):
    return (
        response_id,
        run,
        sector,
        page_no,
        50,
        version,
        "public",
        status,
        to_json_text(body),
        START,
    )


def make_estimate_call(call_id, chunk_no, body, run=1, status=200, fetched_at=START):
    return (call_id, run, chunk_no, status, to_json_text(body), fetched_at)


def make_response(reply_id, activity_id, body, region="US", status=200, energy=1000):
    request = (activity_id, region, 2021, "20.20", energy, "kWh")
    return (reply_id, *request, status, to_json_text(body), START)


# A sample factor catalog and its estimates, with one row to exercise each load rule.
FACTOR_DOCUMENTS = [
    factor("f1"),
    factor("f2", region="US-CA"),
    factor("f3", "Steam"),
    factor("f4", region="CA-BC"),
    factor("f5", region="ROW_WF"),
    factor("f1", "Grid v2", region="DE", year=2020),
    factor("f6", "Truck", "Transport", "FR", 2022, unit_type="Weight"),
    factor("f7", "No sector", None, "FR"),
    factor("f8", "No place", region=None, year=None),
    factor("f9", "Old grid", year=2022),
    factor(None, "No id", region="BE"),
]
ESTIMATE_DOCUMENTS = [
    estimate("f1", 400),
    estimate("f2", 200, "US-CA"),
    estimate("f3", 100, value=4, unit="MMBTU"),
    estimate("f4", 0.0004, "CA-BC"),
    estimate("f5", 500, "ROW_WF"),
    estimate("f1", 999),
    estimate("f7", 50, "FR"),
    estimate("fX", 60),
    estimate("f8", 70, None, None),
    estimate("f9", 80, year=2019),
    {"error": "no_match"},
    estimate("f6", 10, "FR", 2022, value=0),
]
