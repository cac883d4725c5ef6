import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caudal import schemas
from caudal.operators.quality import profile_types, profile_values
from caudal.session import run_concurrently, scratch, create_small_df, write_out
from caudal.sources import csv_files
from caudal.sources.csv_files import read_csv_infer_schema
from caudal.sources.datasets import Dataset, read_source
from caudal.sources.exports import CsvExport, export_csv
from caudal.sources.files import HadoopFileSystem
from caudal.sources.keyed_tables import KeyedTable, read_table
from caudal.sources.tables import LoadId, Table
from tests.helpers import (
    assert_results_equal,
    get_query_plan,
    settings,
    to_sorted_tuples,
)

KEY_VALUE_SCHEMA = schemas.schema(key=schemas.INT, value=schemas.INT)


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key int, value int")


def make_failing_df(spark):
    return make_key_value_df(spark, (1, 1)).withColumn(
        "value", F.raise_error("broken").cast("int")
    )


@pytest.mark.parametrize("name", ["consumo", "reportes", "leads", "anomalias"])
def test_csv_round_trip_preserves_values(cluster, awkward, tmp_path, name):
    source_df = Dataset(cluster, awkward).read(name)
    export_csv(source_df.limit(1), str(tmp_path / name))
    export_csv(source_df, str(tmp_path / name))
    assert_results_equal(Dataset(cluster, str(tmp_path)).read(name), source_df)


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = tmp_path / "my areas"
    folder.mkdir()
    (folder / "a.csv").write_text(
        'alcaldia,superficie_km2,vocacion_principal\n" Río, 1",1.5,NA\n'
    )
    windows_csv = "\ufeffVocacion_Principal,alcaldia,superficie_km2\r\nx/y,B,NaN\r\n"
    (folder / "b.csv.gz").write_bytes(gzip.compress(windows_csv.encode()))
    (folder / "c.csv").write_text("")
    result_df = read_source(spark, str(folder), schemas.AREAS)
    assert to_sorted_tuples(result_df) == [(" Río, 1", 1.5, None), ("B", None, "x/y")]


@pytest.mark.parametrize(
    "text", ["a, b", 'a,\r\n"b"\n\n' * 9], ids=["plain", "line breaks"]
)
def test_large_file_is_split_and_parsed_once(cluster, tmp_path, text):
    lines = [f'{number},"{text.replace('"', '""')}"' for number in range(5000)]
    (tmp_path / "reportes.csv").write_bytes(
        "\n".join(["folio,alcaldia", *lines]).encode()
    )
    with settings(cluster, {"spark.sql.files.maxPartitionBytes": "10000"}):
        reports_df = Dataset(cluster, str(tmp_path)).read("reportes")
    assert len(reports_df.inputFiles()) > 1 and reports_df.inputFiles()[0].endswith(
        ".parquet"
    )
    assert to_sorted_tuples(reports_df) == [(number, text) for number in range(5000)]


def test_single_line_records_are_materialized_once_without_shuffle(
    cluster, tmp_path, monkeypatch
):
    def track_input_row_counts(func_name):
        counts = []
        original_func = getattr(csv_files, func_name)

        def counting_wrapper(df):
            counts.append(df.count())
            return original_func(df)

        monkeypatch.setattr(csv_files, func_name, counting_wrapper)
        return counts

    rows = [
        (number, "a, b" if number % 500 else "two\nlines") for number in range(5000)
    ]
    lines = [f'{number},"{text}"' for number, text in rows]
    (tmp_path / "reportes.csv").write_text("\n".join(["folio,alcaldia", *lines]))
    materialized_counts = track_input_row_counts("write_out")
    reassembled_counts = track_input_row_counts("_joined_records")
    with settings(cluster, {"spark.sql.files.maxPartitionBytes": "10000"}):
        reports_df = Dataset(cluster, str(tmp_path)).read("reportes")
    assert to_sorted_tuples(reports_df) == rows
    assert reassembled_counts == [20]
    assert sum(materialized_counts) < 5100
    assert "hashpartitioning" not in get_query_plan(reports_df)


@pytest.mark.parametrize("block_bytes", ["300", "1000000"])
def test_lines_inside_quoted_fields_are_not_parsed_as_records(
    cluster, tmp_path, block_bytes
):
    texts = [
        "plain",
        "a\n1,b\r\n\nfolio,alcaldia\nc",
        '\n2,"\r\r\n,\n',
        "d\n" + "3,e\n" * 200,
    ]
    rows = list(enumerate(texts * 4))
    fields = [(number, f'"{text.replace('"', '""')}"') for number, text in rows]
    lines = ["folio,alcaldia", *[f"{number},{text}" for number, text in fields[:8]]]
    swapped_column_lines = [
        "alcaldia,folio",
        *[f"{text},{number}" for number, text in fields[8:]],
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.csv").write_bytes("\r\n".join(swapped_column_lines).encode())
    with settings(cluster, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert to_sorted_tuples(read_csv_infer_schema(cluster, str(tmp_path))) == rows


@pytest.mark.parametrize(
    "damaged",
    [
        ['A,1,"open'],
        ['A,1,"open', 'B,2,"again'],
        ["A,1,234.5,x"],
        ["A,1"],
        ['A,1,"x"y'],
    ],
    ids=[
        "unclosed quote",
        "two unclosed quotes",
        "extra field",
        "short row",
        "text after quotes",
    ],
)
def test_malformed_record_raises_error_with_file_name(spark, tmp_path, damaged):
    # The malformed records are synthetic.
    lines = ["alcaldia,consumo_total,observacion", *damaged, *["B,2,fine"] * 1000]
    (tmp_path / "consumo.csv").write_text("\n".join(lines))
    with pytest.raises((ValueError, PySparkException), match="consumo.csv has a"):
        Dataset(spark, str(tmp_path)).read("consumo")


def test_quoted_field_exceeding_max_record_lines_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_LINES", 5)
    (tmp_path / "notes.csv").write_text('a,b\n1,"open\n' + "2,x\n" * 9 + '3,shut"')
    with pytest.raises(PySparkException, match="never closed"):
        read_csv_infer_schema(spark, str(tmp_path))


def test_column_profiles_match_hand_computed_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,name,size\n1,ñu,1.5\n\n2,"",NA\n2,ñu,2.5\n')
    df = read_csv_infer_schema(spark, str(tmp_path))
    assert to_sorted_tuples(profile_values(df)) == [
        ("n", 3, 0, 2, None),
        ("name", 3, 1, 1, 4),
        ("size", 3, 1, 2, None),
    ]
    assert to_sorted_tuples(profile_types(df)) == [
        ("n", 1, "integer", 3, 0, 5.0),
        ("name", 2, "text", 3, 1, None),
        ("size", 3, "decimal", 3, 1, 4.0),
    ]


def test_spark_csv_reader_sees_only_last_successful_export(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not ours")
    export_csv(spark.range(50).repartition(5), str(tmp_path))
    export = export_csv(make_key_value_df(spark, (1, 2), (3, 4)), str(tmp_path))
    with pytest.raises(PySparkException):
        export.replace(make_failing_df(spark))
    csv_df = spark.read.csv(str(tmp_path), header=True, enforceSchema=False)
    assert csv_df.columns == ["key", "value"] and to_sorted_tuples(csv_df) == [
        ("1", "2"),
        ("3", "4"),
    ]
    assert to_sorted_tuples(export.read()) == [(1, 2), (3, 4)]
    assert (tmp_path / "_notes.txt").exists() and not list(tmp_path.glob("_staging*"))


def test_interrupted_export_is_not_treated_as_complete(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("power cut")

    export = CsvExport(spark, str(tmp_path))
    export.replace(spark.range(50).repartition(5), LoadId("first"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "write_text", fail_write)
        export.replace(make_key_value_df(spark, (1, 2)), LoadId("second"))
    assert export.last_load() is None
    with pytest.raises(FileNotFoundError, match="No finished export"):
        read_source(spark, str(tmp_path), KEY_VALUE_SCHEMA)


def test_undeclared_columns_follow_schema_columns(spark, tmp_path):
    (tmp_path / "demografico.csv").write_text(
        "t.rate,P_vivoe,poblacion,alcaldia\n4.5,9,200.0,A\n"
    )
    census_df = Dataset(spark, str(tmp_path)).read("demografico")
    assert census_df.columns == ["alcaldia", "poblacion", "p_vivoe", "t.rate"]
    assert to_sorted_tuples(census_df) == [("A", 200, 9, "4.5")]


def test_error_names_missing_source_or_column(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="superficie"):
        dataset.read("superficie")
    (tmp_path / "superficie.csv").write_text("alcaldia,vocacion_principal\nA,x\n")
    with pytest.raises(
        ValueError, match="superficie.csv lacks the column superficie_km2"
    ):
        dataset.read("superficie")
    spark.range(1).write.parquet(str(tmp_path / "reportes.parquet"))
    with pytest.raises(ValueError, match="lacks the column alcaldia"):
        dataset.read("reportes")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_csv_infer_schema(spark, str(tmp_path / "nowhere"))


def test_column_missing_from_one_file_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("x\n1\n")
    with pytest.raises(ValueError, match="b.csv lacks the column y"):
        read_csv_infer_schema(spark, str(tmp_path))


def test_schema_is_inferred_from_all_non_null_values(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    path.write_text(
        "whole,real,text,none,day\n1,2,3,NA,2024-01-01\nNA,1.0E-3,3d,,\n-4,,5,NA,\n"
    )
    result_df = read_csv_infer_schema(spark, str(path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert to_sorted_tuples(result_df.select("whole", "real")) == [
        (None, 0.001),
        (-4, None),
        (1, 2.0),
    ]


def test_unwritten_table_is_empty_with_schema_and_raises_without(spark, tmp_path):
    assert Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(make_key_value_df(spark, (1, 1)))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark), LoadId("second"))
    assert to_sorted_tuples(table.read()) == [(1, 1)]
    assert not table.has(LoadId("second"))


def test_reader_snapshot_is_isolated_from_later_commits(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(make_key_value_df(spark, (0, 0)))
    snapshot_df = table.read()
    snapshot_folders = table.folders()
    table.replace(make_key_value_df(spark, (1, 1)))
    for number in range(2, 5):
        table.append(make_key_value_df(spark, (number, number)), LoadId("feed", number))
        assert table.head().version == number + 1
    assert to_sorted_tuples(snapshot_df) == [(0, 0)]
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert to_sorted_tuples(table.read_last_change()) == [(4, 4)]
    assert [table.has(LoadId("feed", number)) for number in (3, 4, 5)] == [
        True,
        True,
        False,
    ]
    assert table.superseded() == snapshot_folders


def test_conflicting_commit_fails_without_overwriting(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = str(tmp_path / "commit.json")
    fs.create_json(path, {"writer": "first ñ"})
    with pytest.raises(FileExistsError):
        fs.create_json(path, {"writer": "second"})
    assert fs.read_json(path) == {"writer": "first ñ"}


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, tmp_path):
    def make_monthly_df(*values):
        return create_small_df(
            spark, [(date(2025, m, 1), v) for m, v in values], "day date, value int"
        )

    table = Table(spark, str(tmp_path), partition_by="day")
    table.replace_partitions(make_monthly_df((1, 10), (3, 30)))
    (january_folder,) = [
        folder for folder in table.folders() if Path(folder).name == "day=2025-01-01"
    ]
    table.replace_partitions(make_monthly_df((3, 31), (5, 50)))
    assert january_folder in table.folders()
    assert_results_equal(table.read(), make_monthly_df((1, 10), (3, 31), (5, 50)))
    assert_results_equal(
        table.read().filter(table.touched_by(make_monthly_df((5, 0)))),
        make_monthly_df((5, 50)),
    )


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_upserts_and_deletes_apply_before_and_after_compaction(
    spark, tmp_path, partition_by
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], partition_by, fold_every=3
    )
    expected = {}
    for change in (
        {1: 1, 2: 2, 9: -1},
        {1: 5, 3: 3},
        {2: -1},
        {4: 4},
        {2: 7, 3: -1},
        {1: 6},
    ):
        table.upsert(make_key_value_df(spark, *change.items()), keep=F.col("value") > 0)
        expected = {
            key: value for key, value in (expected | change).items() if value > 0
        }
        assert to_sorted_tuples(read_table(spark, str(tmp_path))) == sorted(
            expected.items()
        )
    assert table.log.superseded()
    assert to_sorted_tuples(
        table.matching(make_key_value_df(spark, (2, 0), (3, 0)).select("key"))
    ) == [(2, 7)]


def test_merge_writes_only_new_keys_and_newer_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.merge_latest(make_key_value_df(spark, (1, 5), (2, 5), (3, 5)), ["value"])
    table.merge_latest(
        make_key_value_df(spark, (1, 4), (2, 5), (3, 6), (3, 1), (4, None)), ["value"]
    )
    assert to_sorted_tuples(table.read_last_change()) == [(3, 6), (4, None)]
    assert to_sorted_tuples(table.read()) == [(1, 5), (2, 5), (3, 6), (4, None)]


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
        make_key_value_df(spark, (0, 0))
    )
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    previous_run_folders = table.folders()
    for number in (1, 2):
        table.replace(make_key_value_df(spark, (number, number)))
    table.expire()
    assert table.superseded() == previous_run_folders
    assert to_sorted_tuples(table.read()) == [(2, 2)]


def test_scratch_context_removes_only_its_own_temp_folders(spark):
    outer_df = write_out(make_key_value_df(spark, (1, 1)))
    with scratch(spark):
        (temp_file,) = run_concurrently(
            spark, lambda: write_out(make_key_value_df(spark, (2, 2))).inputFiles()[0]
        )
        assert HadoopFileSystem(spark).exists(temp_file)
    assert not HadoopFileSystem(spark).exists(temp_file)
    assert to_sorted_tuples(outer_df) == [(1, 1)]
