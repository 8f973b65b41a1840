"""Tests for reading and writing collections, JSON and Parquet. Corrupt files are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, time, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseloom.model.schemas import LONG, SCHEMAS, STAMP, TEXT, record, texts
from caseloom.plans.load import merge_files
from caseloom.sources.collections import Source
from caseloom.sources.json_files import read_snapshot, take_snapshot
from caseloom.sources.mixed_files import load_files
from caseloom.sources.parquet_files import FILE_ORDER, read_parquet, write_parquet
from tests.support import frame, collect_sorted_tuples

NUMBERS_SCHEMA = record(n=LONG)


def write(path: Path, **columns) -> Path:
    pq.write_table(pa.table(columns), path)
    return path


def test_write_parquet_limits_rows_per_file_and_uses_snappy_and_microseconds(
    spark, tmp_path
):
    df = spark.range(120, numPartitions=1).withColumn("at", F.localtimestamp())
    write_parquet(df, str(tmp_path / "t"), rows_per_file=50)
    files = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "t").glob("*.parquet"))
    ]
    assert [file.metadata.num_rows for file in files] == [50, 50, 20]
    assert files[0].metadata.row_group(0).column(0).compression == "SNAPPY"
    assert files[0].schema_arrow.field("at").type == pa.timestamp("us")

    write_parquet(df.limit(0), str(tmp_path / "t"))
    assert read_parquet(spark, str(tmp_path / "t"), df.schema).count() == 0


def test_reads_files_matching_prefix_in_file_and_row_order(spark, tmp_path):
    write(tmp_path / "a[1]_2.parquet", n=[3, 4])
    write(tmp_path / "a[1]_1.parquet", n=[2, 1])
    write(tmp_path / "a[1]_3.parquet", other=[0])
    write(tmp_path / "a1.parquet", n=[9])
    df = read_parquet(spark, str(tmp_path), NUMBERS_SCHEMA, prefix="a[1]").orderBy(
        *FILE_ORDER
    )
    assert [row.n for row in df.collect()] == [2, 1, 3, 4, None]


@pytest.mark.parametrize("folder", ["missing", "."])
def test_missing_or_empty_folder_returns_no_rows(spark, tmp_path, folder):
    assert read_parquet(spark, str(tmp_path / folder), NUMBERS_SCHEMA).count() == 0
    result = load_files(spark, str(tmp_path / folder), NUMBERS_SCHEMA, skip_bad=True)
    assert (result.rows.collect(), result.total, result.skipped.collect()) == (
        [],
        0,
        [],
    )


def test_corrupt_files_are_reported_and_fully_skipped_only_when_enabled(
    spark, tmp_path
):
    valid_bytes = write(tmp_path / "p_2 [x].parquet", n=[1, 2, 3]).read_bytes()
    write(tmp_path / "p_4.parquet", n=[4.0])
    write(tmp_path / "p_6.parquet", n=pa.array([], pa.int64()))
    (tmp_path / "p_1.parquet").write_bytes(b"not parquet")
    (tmp_path / "p_3.parquet").write_bytes(valid_bytes[: len(valid_bytes) // 2])
    (tmp_path / "p_7.parquet").write_bytes(b"")
    (tmp_path / "q_1.parquet").write_bytes(valid_bytes)
    (tmp_path / "p_8.parquet.bak").write_bytes(valid_bytes)
    corrupt_path = tmp_path / "p_5.parquet"
    pq.write_table(
        pa.table({"n": range(100, 20_100)}), corrupt_path, row_group_size=10_000
    )
    page_offset = (
        pq.ParquetFile(corrupt_path)
        .metadata.row_group(1)
        .column(0)
        .dictionary_page_offset
    )
    content = bytearray(corrupt_path.read_bytes())
    content[page_offset : page_offset + 40] = b"\xff" * 40
    corrupt_path.write_bytes(content)

    result = load_files(spark, str(tmp_path), NUMBERS_SCHEMA, "p_", skip_bad=True)
    assert collect_sorted_tuples(result.rows) == [(1,), (2,), (3,), (4,)]
    assert [Path(name).stem for (name,) in collect_sorted_tuples(result.skipped)] == [
        "p_1",
        "p_3",
        "p_5",
        "p_7",
    ]
    row_counts = [
        (Path(name).stem, count)
        for name, count in collect_sorted_tuples(result.report.dropna())
    ]
    assert row_counts == [("p_2 [x]", 3), ("p_4", 1), ("p_6", 0)]
    assert result.total == 4
    with pytest.raises(OSError, match="p_1.parquet"):
        load_files(spark, str(tmp_path), NUMBERS_SCHEMA, "p_")


def test_schema_drift_across_files_drops_no_rows(spark, tmp_path):
    noon = datetime(2024, 3, 1, 12)
    write(tmp_path / "1.parquet", _id=["a"], n=[1], hora=[time(9, 5, 7)], at=[noon])
    timestamp_strings = ["2024-03-01T09:00-03:00", "NaT"]
    write(
        tmp_path / "2.parquet",
        at=timestamp_strings,
        n=[2.0, float("nan")],
        _id=["b", "c"],
    )
    write(
        tmp_path / "3.parquet",
        _id=["d", "e"],
        n=["3", "NaN"],
        hora=[None, None],
        extra=[1, 2],
    )
    write(
        tmp_path / "4.parquet", _id=["f"], at=[noon.replace(tzinfo=timezone.utc)], N=[5]
    )
    write(tmp_path / "5.parquet", unrelated=[1])
    schema = record(_id=TEXT, n=LONG, hora=TEXT, at=STAMP)
    assert collect_sorted_tuples(
        load_files(spark, str(tmp_path), schema, skip_bad=True).rows
    ) == [
        (None, None, None, None),
        ("a", 1, "09:05:07", noon),
        ("b", 2, None, noon),
        ("c", None, None, None),
        ("d", 3, None, None),
        ("e", None, None, None),
        ("f", None, None, noon),
    ]


@pytest.mark.parametrize("skip_bad", [False, True])
@pytest.mark.parametrize("store", ["any", "only for spark"])
def test_load_files_accepts_nanosecond_and_unsigned_types(
    spark, tmp_path, skip_bad, store
):
    timestamps = pa.array(
        [1_709_294_400_123_456_789] * 2, pa.timestamp("ns", "America/Lima")
    )
    times = pa.array([time(9, 5, 7, 9)] * 2, pa.time64("ns"))
    write(
        tmp_path / "1.parquet",
        n=pa.array([2**32 - 1, 0], pa.uint32()),
        at=timestamps,
        hora=times,
    )
    write(
        tmp_path / "2.parquet", n=pa.array([7, 2**64 - 1], pa.uint64()), at=[[1], None]
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.t{skip_bad:d}.link./in", tmp_path.as_uri())
    folder = str(tmp_path) if store == "any" else f"viewfs://t{skip_bad:d}/in"

    result = load_files(
        spark, folder, record(n=LONG, at=STAMP, hora=TEXT), skip_bad=skip_bad
    )
    time_values = (datetime(2024, 3, 1, 12, 0, 0, 123456), "09:05:07")
    expected = [
        (None, None, None),
        (0, *time_values),
        (7, None, None),
        (2**32 - 1, *time_values),
    ]
    assert collect_sorted_tuples(result.rows) == expected


def test_load_files_avoids_whole_file_binary_reads(spark, tmp_path, configure):
    write(tmp_path / "1.parquet", n=range(50_000))
    configure({"spark.sql.sources.binaryFile.maxLength": "100"})
    df = load_files(spark, str(tmp_path), NUMBERS_SCHEMA, skip_bad=True).ordered_rows
    assert df.filter("n = source_row").count() == 50_000


def test_merges_in_file_and_row_order_and_skips_corrupt_files(
    spark, warehouse, tmp_path
):
    table = warehouse.keyed_table("t")
    unchanged_row = ("z", 0, None)
    table.replace(
        frame(
            spark, "_id string, n long, own string", [("a", 0, "kept"), unchanged_row]
        )
    )
    write(tmp_path / "t_2.parquet", n=["3", "NaN", "5"], _id=["a", "b", None])
    write(tmp_path / "t_1.parquet", _id=["a", "c", "c", "b"], n=[1, 9, 2, 1])
    (tmp_path / "t_1b.parquet").write_bytes(b"not parquet")
    for folder in (tmp_path / "missing", tmp_path):
        merge_files(warehouse, str(folder), "t_", "t", record(_id=TEXT, n=LONG))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 3, "kept"),
        ("b", None, None),
        ("c", 2, None),
        unchanged_row,
    ]
    assert [
        count for _, count in collect_sorted_tuples(warehouse.report("t_files").read())
    ] == [4, None, 3]


def test_snapshot_round_trips_and_overwrites_previous_snapshot(spark, tmp_path):
    special_text = (
        'dijo "sí" \\ \r\n\t😀 \N{LINE SEPARATOR} e\N{COMBINING ACUTE ACCENT}'
    )
    documents = [
        {
            "_id": "a",
            "fecha": datetime(2024, 3, 1, 1, 2, 3, 456789),
            "descripcion": special_text,
        },
        {"_id": "b", "descripcion": "", "metadatos": [None, {}, {"detalle": "NaN"}]},
        {"_id": "c", "fecha": datetime(1, 1, 1), "metadatos": []},
    ]
    df = frame(spark, SCHEMAS["avances"], documents)
    folder = tmp_path / "snapshot"
    take_snapshot(df.withColumn("_id", F.lit("stale")), str(folder))
    assert collect_sorted_tuples(
        take_snapshot(df, str(folder))
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(
        read_snapshot(spark, str(folder), df.schema)
    ) == collect_sorted_tuples(df)
    assert "😀" in "".join(path.read_text("utf-8") for path in folder.glob("*.json"))


def test_read_snapshot_accepts_json_lines_and_arrays(spark, tmp_path):
    documents = [{"_id": doc_id} for doc_id in "abcdef"]
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, documents[:2])))
    (tmp_path / "compact.json").write_text(json.dumps(documents[2:4]))
    (tmp_path / "pretty printed.json").write_text(
        "\n" + json.dumps(documents[4:], indent=2)
    )
    assert collect_sorted_tuples(
        read_snapshot(spark, str(tmp_path), texts("_id"))
    ) == list(zip("abcdef"))

    (tmp_path / "cut.json").write_text('{"_id":')
    with pytest.raises(Exception, match="cut.json"):
        read_snapshot(spark, str(tmp_path), texts("_id")).collect()


def test_source_reads_raw_json_lines(spark, tmp_path):
    lines = [
        '{"_id":{"$oid":"a"},"lugar":{"nombre":"Azul"},"numero":"7"}',
        "junk",
        '{"_id":"b"}',
    ]
    (tmp_path / "peticions.json").write_text("\n".join(lines))
    source = Source(spark, str(tmp_path), "json")
    assert collect_sorted_tuples(
        source.find("peticions", "numero = 7", ["lugar.nombre"])
    ) == [("a", "Azul")]
    assert source.find("peticions").schema == SCHEMAS["peticions"]


@pytest.mark.parametrize(
    "arguments",
    [
        [""],
        ["unknown"],
        ["peticions", {"numero": 7}],
        ["peticions", "numero >"],
        ["peticions", "missing = 1"],
        ["peticions", None, "numero"],
        ["peticions", None, ["lugar.missing"]],
        ["peticions", None, ["Numero"]],
        ["peticions", None, [None]],
    ],
)
def test_find_rejects_invalid_arguments(make_source, arguments):
    with pytest.raises(ValueError):
        make_source().find(*arguments)
