"""Test scratch storage, versioned tables, file I/O and the relational database."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from carbonloom.runtime import (
    materialize,
    run_concurrently,
    scratch_scope,
    get_checkpoint_dir,
)
from carbonloom.sources.export import (
    EXPORT_SCHEMA,
    publish_facts,
    read_export,
    republish_year,
)
from carbonloom.sources.factor_files import read_array_files, write_array_files
from carbonloom.sources.lookups import read_countries
from carbonloom.warehouse import tables
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.revisions import VersionedTable
from tests.builders import bronze, factor, make_df, collect_sorted_rows, unreadable


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    def create_scratch_file():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    existing_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and create_scratch_file().exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_all_tables_are_registered_for_reset():
    defined_tables = [
        value for value in vars(tables).values() if isinstance(value, tables.Table)
    ]
    assert set(defined_tables) <= set(tables.ALL_TABLES)


def test_existing_table_keeps_bucket_count_when_default_changes(spark, warehouse):
    warehouse.create(tables.FACT)
    assert Warehouse(spark, warehouse.name, buckets=64).bucket_count(tables.FACT) == 2


def test_append_ignores_uncommitted_files_from_killed_application(
    spark, warehouse, tmp_path
):
    def make_region_df(code):
        return make_df(spark, tables.REGIONS.schema, [(code, None)])

    warehouse.create(tables.REGIONS)
    [table_dir] = tmp_path.glob("warehouse/silver/regions-*")
    make_region_df("left behind").write.parquet(
        str(table_dir / "_temporary/0/task_1_0001_m_000000")
    )
    warehouse.append(tables.REGIONS, make_region_df("new"))
    assert collect_sorted_rows(warehouse.read(tables.REGIONS), "region_code") == [
        ("new",)
    ]


def test_versioned_table_returns_latest_rows_and_skips_old_revisions(spark, warehouse):
    table = VersionedTable(warehouse, tables.SCAN_PROGRESS, full_every=2)
    schema = "run_id bigint, sector string, pages_read int, records bigint, stop_reason string"
    expected = {}
    for step, sectors in enumerate([["a", None], [None, "b"], ["a"], [], ["c"]]):
        table.upsert(
            make_df(spark, schema, [(1, sector, step, 0, "") for sector in sectors])
        )
        expected |= dict.fromkeys(sectors, step)
        actual = collect_sorted_rows(table.read(), "sector", "pages_read")
        assert len(actual) == len(expected) and dict(actual) == expected
    assert [part["is_full"] for part in warehouse.partitions(table.table)].count(
        "true"
    ) == 1
    assert collect_sorted_rows(
        table.read(make_df(spark, "sector string", [(None,)])), "pages_read"
    ) == [(1,)]

    files = warehouse.read(table.table).inputFiles()
    with unreadable(
        file for file in files if "revision=1/" in file or "revision=2/" in file
    ):
        assert (table.highest("pages_read"), table.versions().count()) == (4, 4)
        table.replace(table.read())
    assert {part["revision"] for part in warehouse.partitions(table.table)} == {
        "3",
        "4",
        "5",
    }


def test_array_files_preserve_all_json_objects(spark, tmp_path):
    documents = [factor(f"f{n % 20}", "Fernwärme\n") for n in range(30)]
    output_dir = tmp_path / "files"
    # The two extra payloads are intentionally invalid.
    write_array_files(
        bronze(spark, [*documents, "{cut", "[]"]),
        str(output_dir),
        documents_per_file=10,
    )
    arrays = [json.loads(file.read_text()) for file in output_dir.glob("part-*")]
    assert len(arrays) > 1
    saved_documents = [document for array in arrays for document in array]
    assert sorted(saved_documents, key=str) == sorted(documents, key=str)
    assert read_array_files(spark, str(output_dir)).count() == 30


def test_array_files_round_trip_empty_table(spark, tmp_path):
    write_array_files(bronze(spark, []), str(tmp_path / "files"))
    assert read_array_files(spark, str(tmp_path / "files")).isEmpty()


def test_read_array_files_nulls_only_invalid_values(spark, tmp_path):
    documents = [
        factor(
            "a",
            scopes="2",
            year_released="x",
            constituent_gases=[1],
            additional_indicators=5,
        ),
        factor(
            "b",
            scopes=["2", "1"],
            year_released=2020,
            constituent_gases={"co2": "", "ch4": 2},
        ),
    ]
    (tmp_path / "saved.json").write_text(json.dumps(documents, indent=2))
    columns = [
        "factor_id",
        "scopes",
        "year_released",
        "co2",
        "ch4",
        "additional_indicators",
    ]
    assert collect_sorted_rows(read_array_files(spark, str(tmp_path)), *columns) == [
        ("a", None, None, None, None, None),
        ("b", ["2", "1"], 2020, None, 2.0, None),
    ]


def test_malformed_file_error_includes_filename(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "cut.json").write_text('[{"id": "a"}, {"id"')
    with pytest.raises(SparkRuntimeException, match="cut.json"):
        read_array_files(spark, str(tmp_path)).collect()


def test_read_countries_supports_iso_3166_json(spark, tmp_path):
    path = tmp_path / "iso_3166-1.json"
    iso_countries = {"3166-1": [{"alpha_2": "NA", "alpha_3": "NAM", "name": "Namibia"}]}
    path.write_text(json.dumps(iso_countries, indent=2))
    assert collect_sorted_rows(read_countries(spark, str(path))) == [("NA", "Namibia")]


def test_republish_year_leaves_other_partitions_unchanged(spark, tmp_path):
    facts_df = make_df(
        spark,
        EXPORT_SCHEMA,
        [(f"k{year}", "", None, "", year) for year in (2020, 2021)],
    )
    export_dir = tmp_path / "export"
    publish_facts(facts_df, str(export_dir))
    files_before = set((export_dir / "year=2020").rglob("*"))
    republish_year(facts_df, str(export_dir), 2021)
    assert set((export_dir / "year=2020").rglob("*")) == files_before
    assert collect_sorted_rows(
        read_export(spark, str(export_dir)), "year", "export_no"
    ) == [(2020, 1), (2021, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        publish_facts(facts_df, str(export_dir))


def test_republish_year_can_populate_and_clear_partition_from_new_session(
    spark, tmp_path
):
    export_dir = str(tmp_path / "export")
    new_session = spark.newSession()
    publish_facts(make_df(spark, EXPORT_SCHEMA, []), export_dir)
    assert read_export(spark, export_dir).isEmpty()
    facts_df = make_df(
        new_session,
        EXPORT_SCHEMA,
        [(f"k{year}", "", None, "", year) for year in (-1, 2021)],
    )
    for year in (-1, 2021):
        republish_year(facts_df, export_dir, year)
    republish_year(facts_df.filter("year <> 2021"), export_dir, 2021)
    assert collect_sorted_rows(read_export(spark, export_dir), "year", "export_no") == [
        (-1, 2)
    ]
