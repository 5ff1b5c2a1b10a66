"""Parsing of uploaded CSV files. All files are synthetic, and most are deliberately malformed."""

import random
import re
from collections import defaultdict
from datetime import datetime

import pytest

from moodmill import jobs
from moodmill.plans.uploads.first_load import import_csv
from moodmill.plans.uploads.ingest import parse_post_records
from moodmill.sources.csv_uploads import read_upload_folder
from moodmill.sources.tables import read_csv
from tests.support import assert_same_rows, collect_by_key, collect_rows, write_study

MISSING = ("", "NA", "N/A", "NaN", "null")

CHECK_INS = [
    b",phq.day,phq_day,user_id,age,sex,time,q10,Q1\r\n"
    b"0,3,9,-7,1.5e1, male,2024-02-29 23:59:59,0,1\r\n"
    b"1,2147483648,9,9223372036854775808,1e999,NA,2023-02-29 00:00:00, 1,2\r\n"
    b'2,1.0,9,+7,.5,"null",2024-01-01 24:00:00,1d,3\r\n'
    b"3,1,9,1,1,female,2024-01-01 00:00:00,1,1,surplus\r\n"
    b'4,"5\n",9,007,Infinity,x,2024-01-01T00:00:00\r\n',
    b"user_id\n",
    b"",
]


def reference_parse_csv(content):
    """Parse CSV content one character at a time and return its encoding and records."""
    try:
        encoding, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    records = []
    fields = [""]
    state = "start"
    is_blank = True
    i = 0
    while i < len(text):
        step = 2 if text.startswith('""' if state == "quoted" else "\r\n", i) else 1
        token, i = text[i : i + step], i + step
        if state == "quoted":
            state = "plain" if token == '"' else state
            fields[-1] += "" if token == '"' else token[0]
        elif token in ("\n", "\r\n"):
            records += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
            continue
        elif token == ",":
            fields, state = [*fields, ""], "start"
        elif token == '"' and state == "start":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + token, "plain"
        is_blank = False
    return encoding, records + ([] if is_blank else [fields])


def reference_field_value(header, record, name):
    position = header.index(name) if name in header else len(record)
    return (
        record[position]
        if position < len(record) and record[position] not in MISSING
        else None
    )


def make_uploads(contents):
    uploaded_at = datetime(2024, 1, 1)
    return [
        {
            "file_id": n,
            "file_name": f"{n}.csv",
            "uploaded_at": uploaded_at,
            "content": content,
        }
        for n, content in enumerate(contents)
    ]


@pytest.fixture(scope="module")
def post_files():
    rng = random.Random(6)
    headers = [
        b"text,class\n",
        b'\xef\xbb\xbf"text",class,text\r\n',
        b"\n\n,class,text\n",
    ]
    headers += [b"text\n", b""]
    fragments = [
        b",",
        b",",
        b'"',
        b'"',
        b'""',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"\\",
        b" ",
    ]
    fragments += [b"NA", b"-1", b"2.5", b"word", "雨 \x85".encode()]
    fuzzed_files = [
        rng.choice(headers)
        + b"".join(rng.choices(fragments + invalid_utf8, k=rng.randrange(30)))
        for invalid_utf8 in ([], [], [b"\xe9"], [b"\xed\xa0\x80"])
        for _ in range(80)
    ]
    return [
        *fuzzed_files,
        b"",
        b"\xef\xbb\xbf",
        b'text\n"' + b'long "" line\n' * 30_000 + b'"',
    ]


@pytest.fixture(scope="module")
def uploads(tmp_path_factory, post_files):
    tables = {
        "post_exports": make_uploads(post_files),
        "survey_exports": make_uploads(CHECK_INS),
    }
    return write_study(tmp_path_factory.mktemp("uploads"), **tables)


@pytest.fixture(scope="module")
def files_by_hand(post_files):
    files = [("posts", *file) for file in enumerate(post_files)]
    files += [("survey", *file) for file in enumerate(CHECK_INS)]
    return [(*file, *reference_parse_csv(file[2])) for file in files]


def test_posts_are_loaded_or_quarantined(spark, uploads, files_by_hand, workspace):
    expected_rows, quarantine_keys = [], set()
    for source, file_id, _, encoding, records in files_by_hand:
        for record_no, record in enumerate(
            records[1:] if source == "posts" else [], start=1
        ):
            if len(record) > len(records[0]):
                quarantine_keys.add((file_id, record_no))
                continue
            values = {
                name: reference_field_value(records[0], record, name)
                for name in ("text", "class")
            }
            expected_rows.append(
                {
                    "file_id": file_id,
                    "record_no": record_no,
                    "encoding": encoding,
                    **values,
                }
            )
    assert len(expected_rows) > 100 and len(quarantine_keys) > 20

    jobs.posts_csv_ingest(spark, uploads, workspace.folder.path)
    assert_same_rows(
        collect_rows(jobs.posts_csv_ingest(spark, uploads, workspace.folder.path)),
        expected_rows,
    )
    quarantine_df = workspace.read("uploaded_posts_quarantine").select(
        "file_id", "record_no"
    )
    assert sorted(quarantine_df.collect()) == sorted(quarantine_keys)


def test_encoding_report(spark, uploads, files_by_hand):
    expected = [
        {
            "source": source,
            "file_id": file_id,
            "encoding": encoding,
            "has_bom": encoding == "UTF-8" and content.startswith(b"\xef\xbb\xbf"),
            "header_fields": len(records[0]) if records else 0,
            "n_records": len(records[1:]),
            "short_records": sum(len(record) < len(records[0]) for record in records),
            "long_records": sum(len(record) > len(records[0]) for record in records),
        }
        for source, file_id, content, encoding, records in files_by_hand
    ]
    assert_same_rows(
        collect_rows(jobs.export_encoding_report(spark, uploads)), expected
    )


def test_schema_report(spark, uploads, files_by_hand):
    columns = defaultdict(list)
    for source, *_, records in files_by_hand:
        for name in set(records[0]) if records else ():
            valid_records = [
                record for record in records[1:] if len(record) <= len(records[0])
            ]
            columns[source, name].append(
                [reference_field_value(records[0], r, name) for r in valid_records]
            )
    type_patterns = {
        "empty": "(?!)",
        "integer": "-?[0-9]+",
        "decimal": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
        "text": "(?s).*",
    }
    expected = []
    for (source, name), values_per_file in columns.items():
        values = sum(values_per_file, [])
        non_null = [value for value in values if value is not None]
        matching_types = (
            t
            for t in type_patterns
            if all(re.fullmatch(type_patterns[t], v) for v in non_null)
        )
        expected.append(
            {
                "source": source,
                "column_name": name,
                "n_files": len(values_per_file),
                "n_values": len(values),
                "n_missing": len(values) - len(non_null),
                "inferred_type": next(matching_types),
                "has_score_prefix": name.startswith(("phq", "Q")),
            }
        )
    assert_same_rows(collect_rows(jobs.export_schema_report(spark, uploads)), expected)


def test_survey_ingest_nulls_and_counts_invalid_values(spark, uploads):
    columns = [
        "record_no",
        "phq_day",
        "user_id",
        "age",
        "sex",
        "answer_time",
        "q10",
        "bad_fields",
    ]
    rows = collect_rows(
        jobs.survey_csv_ingest(spark, uploads).select(*columns).orderBy("record_no")
    )
    assert [tuple(row.values()) for row in rows] == [
        (1, 3, -7, 15.0, " male", datetime(2024, 2, 29, 23, 59, 59), 0.0, 0),
        (2, None, None, None, None, None, None, 5),
        (3, None, None, None, None, None, None, 5),
        (5, None, 7, None, "x", None, None, 3),
    ]


def test_numeric_features_count_each_imputed_value_once(spark, uploads):
    rows = collect_by_key(jobs.export_numeric_features(spark, uploads), "record_no")
    assert rows[1]["features"] == [15.0, 0.0, 3.0] + [0.0] * 38
    imputed_counts = {
        n: (r["n_absent"], r["n_missing"], r["n_unreadable"]) for n, r in rows.items()
    }
    assert imputed_counts == {
        1: (38, 0, 0),
        2: (38, 0, 3),
        3: (38, 0, 3),
        5: (38, 1, 2),
    }


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_csv_readers_support_utf8_and_latin1(spark, tmp_path, encoding):
    (tmp_path / "posts.csv").write_bytes(
        'text,class\n"café\n""au"" lait",x\n'.encode(encoding)
    )
    upload_df = parse_post_records(read_upload_folder(spark, str(tmp_path))).select(
        "text", "class"
    )
    expected = [('café\n"au" lait', "x")]
    assert read_csv(spark, str(tmp_path)).collect() == upload_df.collect() == expected


def test_import_csv_bootstraps_study(spark, tmp_path):
    lines = [",user_id,phq1,phq2,phq3,phq4,phq5,phq6,phq7,phq8,sex,phq.day,time"]
    lines += [
        "0,7,3,3,3,3,3,3,3,NA,male,2.0,2024-01-02 03:04:05",
        "1,7,1,1,1,1,1,1,1,2,male,-1,",
    ]
    (tmp_path / "check-ins.csv").write_text("\n".join(lines))
    imported_df = import_csv(
        spark, str(tmp_path / "check-ins.csv"), str(tmp_path), "survey_responses"
    )
    sorted_df = imported_df.orderBy("response_id").select("answer_time", "phq9")
    assert sorted_df.collect() == [(datetime(2024, 1, 2, 3, 4, 5), None), (None, None)]
    daily_trend_df = jobs.daily_trend(spark, str(tmp_path)).select(
        "phq_day", "total_mean"
    )
    assert sorted(daily_trend_df.collect()) == [(-1, 9), (2, 23)]
