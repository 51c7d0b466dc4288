import csv
import gzip
import math
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from loanlake.functions.csv_fields import parse_as, split_fields
from loanlake.operators.records import (
    explode_extra_columns,
    standardize_types,
    parse_typed_records,
)
from loanlake.plans import stages
from loanlake.plans.lake import Lake
from loanlake.plans.quarantine import quarantine_records
from loanlake.schema import RECORD_SCHEMA
from loanlake.session import build_session
from loanlake.sources.csv_files import list_csv_files, read_csv_files
from loanlake.sources.layers import scan_layer
from tests.books import HEADER, csv_files, csv_line, frame, numbered_lines, write_files
from tests.compare import assert_same_rows
from tests.sessions import MANY_PARTITIONS_CONF, configured, get_physical_plan

# Synthetic files; the unbalanced quotes, extra whitespace and blank lines are deliberate.
UNEVEN_FILES = {
    "big [1]+%41.csv": [
        HEADER,
        *map(csv_line, range(300)),
        "",
        '  "open ',
        HEADER,
        "größe",
        "",
    ],
    "2024/only header.csv": [HEADER],
    "2025/only header.csv": [HEADER],
}


def test_split_fields_matches_python_csv_module(spark):
    lines = [
        "".join(chars) for size in range(1, 7) for chars in product('a," ', repeat=size)
    ]
    lines.append('1,"' + 'long, ""quoted"" ' * 5000 + '",2')
    fields = split_fields(F.col("line"))
    for line, actual in (
        frame(spark, zip(lines), "line string").select("line", fields).collect()
    ):
        assert actual == next(csv.reader([line])), line


def test_numeric_parsing_is_strict(spark):
    cases = [
        (" 34 ", 34, 34, 34.0),
        ("+41", 41, 41, 41.0),
        ("-2147483648", -(2**31), -(2**31), -(2.0**31)),
        ("2147483648", None, 2**31, 2.0**31),
        ("27.0", None, None, 27.0),
        ("2e-1", None, None, 0.2),
        (".5", None, None, 0.5),
        ("NaN", None, None, math.nan),
    ]
    invalid_values = ["11.5%", "52,000", "N/A", " ", "\t5", "1d", "0x10", "٣"]
    invalid_values += ["Infinity", "nan", "1e999"]
    cases += [(text, None, None, None) for text in invalid_values]
    parsed_cols = (
        parse_as("text", dtype()) for dtype in (IntegerType, LongType, DoubleType)
    )
    assert_same_rows(
        frame(spark, cases, "text string").select("text", *parsed_cols), cases
    )


def test_standardize_types_adds_missing_and_preserves_extra_columns(spark):
    df = frame(
        spark, [("x", " 30", 7)], "branch string, person_age string, loan_amnt long"
    )
    typed_df = standardize_types(df)
    assert all(
        typed_df.schema[field.name].dataType == field.dataType
        for field in RECORD_SCHEMA
    )
    row = typed_df.first()
    assert (row.branch, row.person_age, row.loan_amnt, row.housing) == (
        "x",
        30,
        7,
        None,
    )


def test_schema_is_inferred_across_files(spark, tmp_path):
    contents = {
        "a.csv": ["id,Rate,note", "1,2,"],
        "b.csv": ["rate,ID,tag", "2.5,9999999999,x"],
    }
    records_df = stages.scan_raw_csv(spark, write_files(tmp_path, contents))
    assert (
        records_df.schema.simpleString()
        == "struct<id:bigint,Rate:double,note:string,tag:string>"
    )
    assert_same_rows(records_df, [(1, 2.0, None, None), (9999999999, 2.5, None, "x")])


def test_landing_preserves_bytes_across_splits_and_part_files(spark, tmp_path):
    source = write_files(tmp_path / "source", UNEVEN_FILES)
    raw_dir = tmp_path / "raw"
    with configured(spark, MANY_PARTITIONS_CONF):
        stages.land_raw(spark, source, str(raw_dir))
        assert_same_rows(
            read_csv_files(spark, str(raw_dir)).lines, numbered_lines(UNEVEN_FILES)
        )
    listing = list_csv_files(spark, str(raw_dir)).orderBy("file_name").collect()
    assert [row.file_name for row in listing] == sorted(UNEVEN_FILES)
    assert read_csv_files(spark, str(raw_dir), only=listing[-1:]).lines.count() == 306
    part_files = sorted(raw_dir.glob("file_name=big*/part-*"))
    assert len(part_files) > 1
    original = (tmp_path / "source" / "big [1]+%41.csv").read_bytes()
    assert b"".join(part.read_bytes() for part in part_files) == original


@pytest.mark.parametrize("splitting", [{}, MANY_PARTITIONS_CONF])
def test_landing_preserves_bom_and_crlf_without_shuffle(spark, tmp_path, splitting):
    lines = [f"\ufeff{line}" for line in (HEADER, *map(csv_line, range(60)))]
    source = tmp_path / "a.csv"
    lake = Lake(spark, str(tmp_path / "lake"))
    source.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with configured(spark, splitting):
        assert "partitioning" not in get_physical_plan(
            read_csv_files(spark, str(source)).in_stored_order()
        )
        summary_df = lake.land(str(source))
        assert_same_rows(
            summary_df, [("a.csv", lines[0], 61, len("".join(lines).encode()))]
        )
        landed_df = read_csv_files(spark, lake.path("raw")).lines
        assert_same_rows(landed_df, numbered_lines({"a.csv": lines}))
        stages.land_raw(spark, lake.path("raw"), str(tmp_path / "copy"))
    for layer in ("lake/raw", "copy"):
        part_files = sorted(tmp_path.glob(f"{layer}/*/part-*"))
        assert (len(part_files) > 1) == bool(splitting)
        assert b"".join(part.read_bytes() for part in part_files) == source.read_bytes()


def test_header_with_bom_parses_from_table_and_file(spark, tmp_path):
    contents = {"a.csv": [f"\ufeff{HEADER}", csv_line(1)]}
    sources = csv_files(spark, contents), read_csv_files(
        spark, write_files(tmp_path, contents)
    )
    assert [parse_typed_records(source).first().loan_id for source in sources] == [1, 1]


def test_fails_if_file_changes_between_count_and_read(spark, tmp_path):
    lines_df = read_csv_files(
        spark, write_files(tmp_path, {"a.csv": ["head", "abc"]})
    ).lines
    write_files(tmp_path, {"a.csv": ["head", "a", "c"]})
    with pytest.raises(PySparkException, match="changed while"):
        lines_df.collect()


def test_loads_thousands_of_distinct_columns_without_data_loss(spark, tmp_path):
    extra_cols = {n: [f"Col {n}.{k}" for k in range(100)] for n in range(20)}
    contents = {
        f"{n}.csv": [
            ",".join([HEADER, *cols]),
            ",".join([csv_line(n), *map(str, range(100))]),
        ]
        for n, cols in extra_cols.items()
    }
    stages.build_processed(
        spark, write_files(tmp_path / "raw", contents), str(tmp_path / "out")
    )
    values_df = explode_extra_columns(
        scan_layer(spark, str(tmp_path / "out")), "loan_id"
    )
    expected = [
        (n, name, "int", k)
        for n, cols in extra_cols.items()
        for k, name in enumerate(cols)
    ]
    assert_same_rows(values_df.drop("double_value", "text_value"), expected)


def test_extra_columns_preserve_case_and_declared_or_inferred_type(spark, tmp_path):
    contents = {
        "a.csv": [
            "person_age,Score,Branch,BRANCH,Fee",
            "30, 7 , x ,y,1",
            "5,8,,,1.5",
            "31,,,,",
        ],
        "b.csv": ["person_age,score,fee", "40,high,9999999999"],
    }
    raw_dir = write_files(tmp_path / "raw", contents)
    out_dir = str(tmp_path / "out")
    stages.build_processed(
        spark, raw_dir, out_dir, declared=StructType.fromDDL("SCORE smallint")
    )
    processed_df = scan_layer(spark, out_dir)
    assert dict(processed_df.dtypes)["SCORE"] == "smallint"
    assert_same_rows(
        processed_df.select("person_age", "SCORE"), [(30, 7), (31, None), (40, None)]
    )
    assert_same_rows(
        explode_extra_columns(processed_df, "file_name", "line_no"),
        [
            ("a.csv", 2, "Branch", "string", None, None, " x "),
            ("a.csv", 2, "Fee", "double", None, 1.0, None),
            ("b.csv", 2, "fee", "bigint", 9999999999, None, None),
        ],
    )
    with pytest.raises(ValueError, match="risk_bucket"):
        stages.build_processed(
            spark, raw_dir, out_dir, declared=StructType.fromDDL("Risk_Bucket string")
        )


def test_line_numbers_are_stable_when_input_splits_change(spark, tmp_path):
    lines_df = read_csv_files(spark, write_files(tmp_path, UNEVEN_FILES)).lines
    assert lines_df.sparkSession is spark
    with configured(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(lines_df, numbered_lines(UNEVEN_FILES))


def test_reads_files_in_reused_session_with_application_settings(spark, tmp_path):
    session = build_session(settings={"spark.executor.memory": "3g"})
    assert (
        read_csv_files(session, write_files(tmp_path, {"a.csv": ["h"]})).lines.count()
        == 1
    )


def test_reads_single_gzip_file_with_crlf(spark, tmp_path):
    path = tmp_path / "loans.csv.gz"
    path.write_bytes(gzip.compress(b"a,b\r\n1,2\r\n"))
    expected = [("loans.csv.gz", 1, "a,b"), ("loans.csv.gz", 2, "1,2")]
    assert_same_rows(read_csv_files(spark, str(path)).lines, expected)


def test_landing_overwrites_only_files_with_same_name(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.land(
        write_files(tmp_path / "first", {"a.csv": ["h", "1", "2"], "b.csv": ["g", "é"]})
    )
    summary_df = lake.land(write_files(tmp_path / "second", {"a.csv": ["new"]}))
    assert_same_rows(summary_df, [("a.csv", "new", 1, 3)])
    landed_df = read_csv_files(spark, lake.path("raw")).lines
    assert_same_rows(
        landed_df, [("a.csv", 1, "new"), ("b.csv", 1, "g"), ("b.csv", 2, "é")]
    )


def test_missing_source_fails_before_writing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    for job in (lake.land, lake.run, lake.resume):
        with pytest.raises(FileNotFoundError):
            job(str(tmp_path / "absent"))
    assert not list(tmp_path.iterdir())


def test_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    source = write_files(tmp_path / "inside", {"a.csv": [HEADER]})
    with pytest.raises(ValueError, match="overlap"):
        stages.build_processed(spark, source, str(tmp_path))
    assert (tmp_path / "inside" / "a.csv").exists()


def test_quarantine_routes_every_record_and_overwrites_outputs_on_rerun(
    spark, tmp_path
):
    accepted_dir = str(tmp_path / "accepted")
    rejected_dir = str(tmp_path / "rejected")
    previous_batch = csv_files(spark, {"old.csv": [HEADER, csv_line(9), "x"]})
    quarantine_records(previous_batch, accepted_dir, rejected_dir)
    lines = [
        HEADER,
        csv_line(1),
        " ",
        csv_line(2, person_age="?") + ",surplus",
        csv_line(3, person_age=None, loan_amnt="1.5", loan_status="y"),
        csv_line(4, person_age=None),
        csv_line(5, person_age=17, person_emp_length=61),
        csv_line(6, person_emp_length="NaN"),
    ]
    counts = quarantine_records(
        csv_files(spark, {"a.csv": lines}), accepted_dir, rejected_dir
    )
    assert counts == {"accepted": 1, "rejected": 5}
    assert_same_rows(
        spark.read.parquet(accepted_dir).select("line_no", "loan_id"), [(2, 1)]
    )
    assert_same_rows(
        spark.read.parquet(rejected_dir),
        [
            ("a.csv", 4, lines[3], "field_count", None),
            ("a.csv", 5, lines[4], "bad_number", "loan_amnt"),
            ("a.csv", 6, lines[5], "age_missing", None),
            ("a.csv", 7, lines[6], "age_out_of_range", None),
            ("a.csv", 8, lines[7], "employment_too_long", None),
        ],
    )
