"""Tests for reading delimited files. All test data is synthetic, some deliberately malformed."""

import csv
import gzip
import io
from collections import Counter

import numpy as np
import pytest

from flockmap.functions.text import FILE_NULL_TOKENS
from flockmap.operators.cleaning import numeric_text_columns, parse_numbers
from flockmap.operators.profiling import infer_column_types
from flockmap.session import override_settings
from flockmap.sources.delimited import DelimitedFormat, read_delimited


def load(spark, tmp_path, files, drop_duplicates=True, **options):
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    return read_delimited(
        spark, str(tmp_path), DelimitedFormat(**options), drop_duplicates
    )


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_detects_header_and_delimiter_per_file(spark, tmp_path):
    files = {
        "plain.csv": "id,a,b\n1,x,y\n",
        "shuffled file.tsv": '\r\n B \tID\tother\tb\t"A"\r\ny2\t2\tz\tsecond b\tx,2\r\n\r\n',
        "narrow.csv": "\ufeffId,b\n3,y3\n4",
        "bare.csv": "id,a,b",
        "empty.csv": "",
    }
    result = load(spark, tmp_path, files, columns=["id", "a", "b"])
    expected = [
        ("1", "x", "y"),
        ("2", "x,2", "y2"),
        ("3", None, "y3"),
        ("4", None, None),
    ]
    assert rows_of(result.rows) == Counter(expected)


def test_columns_are_inferred_from_headers(spark, tmp_path):
    files = {
        "one.csv": "ID,Dose (mg.)\n1,2\n",
        "two.csv": "ID,Dose (mg.),`odd`\n3,4,5\n",
    }
    assert load(spark, tmp_path, files).rows.columns == ["id", "dose (mg.)", "`odd`"]
    assert load(spark, tmp_path, files, normalize_names=False).rows.columns[0] == "ID"


def test_malformed_lines_are_rejected_with_reason_and_source_file(spark, tmp_path):
    text = 'a,b\n1,2,3\n1,2,\n"open,2\n1,"x""\n5" tube,"ok"!\n'
    result = load(spark, tmp_path, {"bad.csv": text})
    assert rows_of(result.rows) == Counter([('5" tube', "ok!")])
    assert result.n_rejected == 4
    assert {row.line: row.reason for row in result.rejected.collect()} == {
        "1,2,3": "surplus cells",
        "1,2,": "surplus cells",
        '"open,2': "unclosed quote",
        '1,"x""': "unclosed quote",
    }
    assert all(row.file.endswith("bad.csv") for row in result.rejected.collect())


def test_only_exact_null_tokens_become_null(spark, tmp_path):
    non_null_values = ["  ", "NA ", "na", "..", "none", "a\rb", "\\N"]
    values = [
        *FILE_NULL_TOKENS,
        *(f'"{token}"' for token in FILE_NULL_TOKENS),
        *non_null_values,
    ]
    text = "n,cell\n" + "".join(f"{i},{value}\n" for i, value in enumerate(values))
    actual = rows_of(load(spark, tmp_path, {"gaps.csv": text}).rows.select("cell"))
    assert actual == Counter(
        [(None,)] * 2 * len(FILE_NULL_TOKENS) + [(value,) for value in non_null_values]
    )


def test_duplicates_are_counted_and_deduplication_is_optional(spark, tmp_path):
    files = {"one.csv": "a,b\n1,NA\n1,.\na,b\n", "two.csv": "b,a\n,1\n"}
    deduplicated = load(spark, tmp_path, files, columns=["a", "b"])
    assert rows_of(deduplicated.rows) == Counter([("1", None), ("a", "b")])
    assert (deduplicated.n_rows, deduplicated.n_repeated) == (2, 2)
    with_duplicates = load(
        spark, tmp_path, files, drop_duplicates=False, columns=["a", "b"]
    )
    assert rows_of(with_duplicates.rows) == Counter({("1", None): 3, ("a", "b"): 1})


@pytest.mark.parametrize("separator", [",", "\t", ";", "|", "^"])
def test_random_fields_round_trip(spark, tmp_path, separator):
    rng = np.random.default_rng(0)
    alphabet = list('a",\t;|^\\ é🧪')
    fields = [
        "".join(rng.choice(alphabet, length)) for length in rng.integers(1, 6, 1200)
    ]
    rows = list(zip(fields[0::3], fields[1::3], fields[2::3]))
    rows.append(('"' * 20_000, "x" * 20_000, separator * 20_000))
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(["abc", *rows])
    result = load(
        spark,
        tmp_path,
        {"f.txt": buffer.getvalue()},
        separator=separator,
        gap_tokens=[""],
    )
    assert rows_of(result.rows) == Counter(set(rows))


def test_headers_apply_to_multi_partition_and_compressed_files(spark, tmp_path):
    (tmp_path / "packed.tsv.gz").write_bytes(gzip.compress(b"n\tsquare\n-2\t4\n"))
    text = "square,n\n" + "".join(f"{n * n},{n}\n" for n in range(3000))
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result = load(spark, tmp_path, {"large.csv": text}, columns=["n", "square"])
    assert rows_of(result.rows) == Counter(
        (str(n), str(n * n)) for n in [-2, *range(3000)]
    )


def test_numeric_parsing_is_strict(spark):
    valid = {
        " 1.50": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "2e-3": 0.002,
        "+1E3 ": 1000.0,
        "-0": 0.0,
    }
    invalid = ["<1", "2,5", "1d", "1f", "inf", "0x10", "1e999", "1e", "."]
    invalid += ["\t1", "1\n", "1 2", "\N{FULLWIDTH DIGIT ONE}"]
    df = spark.createDataFrame(
        [(text, text) for text in [*valid, *invalid]], ["text", "value"]
    )
    assert dict(parse_numbers(df, ["value"]).collect()) == valid | dict.fromkeys(
        invalid
    )


def test_column_with_one_non_numeric_value_is_inferred_as_string(spark):
    rows = [("1", "1", None, "7"), (" 2.5", "<1", None, "8")]
    df = spark.createDataFrame(
        rows, "clean string, stray string, empty string, id string"
    )
    assert sorted(map(tuple, infer_column_types(df.drop("id")).collect())) == [
        ("clean", 2, 2, "double"),
        ("empty", 0, 0, "double"),
        ("stray", 2, 1, "string"),
    ]
    assert numeric_text_columns(df) == ["clean", "empty", "id"]
    assert (
        infer_column_types(df.limit(0)).filter("inferred_type = 'double'").count() == 4
    )
