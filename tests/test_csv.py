"""CSV files with quoted line breaks are read by many tasks, with the rows that a whole read gives."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from valuecard.sources.csv import CSV_READ_OPTIONS, csv_records, read_csv_feed

# Made-up fields that are hard to read from the middle of a file.
PARTS = ["a", "b c", ",", '"', "\n", "é", '","', '"\n"', "\n\n", 'x",y\n"']


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for n, v in zip(names, ("2000", "0")):
        spark.conf.set(n, v)
    yield
    for n, v in zip(names, before):
        spark.conf.set(n, v)


def made_up_rows(seed: int, n: int) -> list[tuple[str, ...]]:
    rnd = random.Random(seed)
    return [tuple("v" + "".join(rnd.choices(PARTS, k=rnd.choice((0,) * 12 + (1, 2, 8)))) for _ in range(3)) for _ in range(n)]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_one_file_is_read_by_many_tasks(spark, out_dir, small_splits, quoting, line_end):
    rows = made_up_rows(1, 2000)
    if line_end == "\r":
        rows = [tuple(v.replace("\n", "\r") for v in row) for row in rows]
    path = os.path.join(out_dir, "feed.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        csv.writer(fh, quoting=quoting, lineterminator=line_end).writerows([("A", "B", "C"), *rows])
    df = read_csv_feed(spark, path, {"A": "a", "B": "b", "C": "c"}, null_markers=False)
    assert [tuple(r) for r in df.orderBy("line_no").collect()] == [(i, *r) for i, r in enumerate(rows, 1)]
    per_task = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_task) < len(rows) / 2


def test_records_of_many_files(spark, out_dir, small_splits):
    """Headers with a line break, blank lines, files without lines, and splits that are joined or sent to all tasks."""
    want = []
    for i, n in enumerate((300, 0, 1, 200)):
        rows = made_up_rows(i, n)
        want += rows
        with open(os.path.join(out_dir, f"{i}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\ufeff" if i == 0 else "\n")
            out = csv.writer(fh, lineterminator="\n")
            out.writerow(("A, first\nsecond", "B", "C"))
            for row in rows:
                out.writerow(row)
                fh.write("\n")
    open(os.path.join(out_dir, "4.csv"), "w").close()
    for most in (1000, 0):
        records = csv_records(spark, out_dir, broadcast_splits=most)
        got = records.select("line_no", F.from_csv("record", "a string, b string, c string", CSV_READ_OPTIONS).alias("r"))
        assert [tuple(r) for r in got.select("line_no", "r.*").orderBy("line_no").collect()] == [(i, *r) for i, r in enumerate(want, 1)]


def test_unclosed_and_stray_quotes_are_read_as_in_a_whole_file(spark, out_dir, small_splits):
    # Made-up faulty lines.
    rnd = random.Random(3)
    odd = ['a"b', 'a"', '"ab"c', '"ab" ', '"a"b"c', '"x\ny"', '"x"y\n', "", '""', "plain"]
    path = os.path.join(out_dir, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("A,B,C\n" + "".join(",".join(rnd.choices(odd, k=rnd.choice((2, 3, 3, 4)))) + "\n" for _ in range(2000)) + '1,"open\nend,')
    whole = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(path)
    want = [tuple(v or None for v in r) for r in whole.collect()]
    df = read_csv_feed(spark, path, {"A": "a", "B": "b", "C": "c"}, null_markers=False)
    assert [tuple(r)[1:] for r in df.orderBy("line_no").collect()] == want


def test_lines_without_breaks_are_numbered_in_file_order(spark, out_dir, small_splits):
    for i, n in enumerate((900, 0, 700)):
        with open(os.path.join(out_dir, f"{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write("A,B\n" + "".join(f'{i}-{j},"x, ""y"""\n' for j in range(n)))
    want = [(k, v, 'x, "y"') for k, v in enumerate([f"{i}-{j}" for i, n in ((0, 900), (2, 700)) for j in range(n)], 1)]
    df = read_csv_feed(spark, out_dir, {"A": "a", "B": "b"})
    assert [tuple(r) for r in df.orderBy("line_no").collect()] == want
