"""Reading raw feeds from quoted CSV text.

Columns are chosen by header name and read as text; a user schema would bind by position,
so the header is read first and the columns are then selected by name. Fields may hold
quoted commas, doubled quotes and line breaks. Large files are read by many tasks: each
reads a split of the file as text, and the quotes tell which lines make up one record
(:func:`csv_records`).

File order matters ("first line wins"), so each line gets its 1-based number in file
order, computed from per-split counts rather than a global window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecard.functions import read_rule
from valuecard.session import checkpoint_dir
from valuecard.sources.tables import SchemaError

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "inferSchema": "false",
}

#: A split takes about 200 bytes, so these take up to 10 MB.
MAX_BROADCAST_SPLITS = 50_000
#: Keys that the lines of a split are spread over otherwise.
_SALTS = 64

# Possessive patterns: they take time in proportion to a line's length, and no stack.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_OPEN_FIELD = rf'(?:(?:"{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+"{_QUOTED}\z'
#: A line that starts a record and ends inside a quoted field.
OPENS = rf"\A\x{{FEFF}}?+{_OPEN_FIELD}"
#: A line that starts inside a quoted field and ends inside one, the same or a later one.
STAYS = rf'\A{_QUOTED}(?:\z|"[^,]*+,{_OPEN_FIELD})'

BOM = "\ufeff"
FIRST_ID_HEADER = "Facility ID"


def _repair_header(name: str, position: int, blank_first: str | None) -> str:
    name = name[1:] if position == 0 and name.startswith(BOM) else name
    if position == 0 and blank_first and (name.strip() == "" or name.startswith("Unnamed") or name == "_c0"):
        return blank_first
    return name


def tag_file_order(df: DataFrame) -> DataFrame:
    """Add the columns that define file order; call it directly on a file scan."""
    return df.withColumns(
        {
            "__file": F.col("_metadata.file_path"),
            "__start": F.col("_metadata.file_block_start"),
            "__mid": F.monotonically_increasing_id(),
        }
    )


def line_numbers(tagged: DataFrame, name: str = "line_no", broadcast_splits: int = MAX_BROADCAST_SPLITS) -> DataFrame:
    """Number rows tagged by :func:`tag_file_order` 1.. in file order.

    A file split is read in order by one task, so inside a split the generated ids rise
    in file order; splits are ordered by (file path, start offset). Only one count per
    split is gathered in one place. Up to ``broadcast_splits`` of these go to every task, which
    spares the lines a shuffle. Beyond that the lines of each split are spread over tasks.
    """
    checkpoint_dir(tagged.sparkSession)
    split = ["__file", "__start"]
    splits = tagged.groupBy(*split).agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    offset = (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first") + F.lit(1)).alias("__offset")
    offsets = splits.select(*split, offset).checkpoint(eager=True)
    if offsets.count() <= broadcast_splits:
        numbered = tagged.join(F.broadcast(offsets), split)
    else:
        spread = offsets.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        numbered = tagged.withColumn("__salt", F.pmod(F.xxhash64("__mid"), F.lit(_SALTS)).cast("int")).join(spread, [*split, "__salt"])
    return numbered.withColumn(name, (F.col("__offset") + F.col("__mid")).cast("long")).drop(*split, "__mid", "__offset", "__salt")


def ends_inside(opens: np.ndarray, stays: np.ndarray, inside: bool) -> np.ndarray:
    """Whether each of successive lines ends inside a quoted field.

    ``opens`` tells it of a line that starts a record, ``stays`` of one that starts inside a
    quoted field, as the first line does if ``inside``.
    """
    flips = np.cumsum(opens & ~stays)
    fixed = np.maximum.accumulate(np.where(opens == stays, np.arange(len(opens)), -1))
    known = fixed >= 0
    return np.where(known, opens[fixed], inside) ^ ((flips - np.where(known, flips[fixed], 0)) % 2 == 1)


_STATE = "struct<n: long, starts_inside: boolean, ends_inside: boolean>"


def _follow_quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's state for both ways in which its split can start.

    ``__outside`` holds if the split starts with a record, ``__inside`` if it starts inside a
    quoted field. ``n`` counts the records that started in the split so far.
    """
    split, carried = None, {}
    for batch in batches:
        if not batch.num_rows:
            continue
        file, start = batch.column("__file"), batch.column("__start")
        opens, stays, blank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("__opens", "__stays", "__blank"))
        new = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1]))
        cuts = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1).tolist(), batch.num_rows]
        states = {False: [], True: []}
        for a, b in pairwise(cuts):
            if split != (split := (file[a].as_py(), start[a].as_py())):
                carried = {False: (0, False), True: (0, True)}
            for way, found in states.items():
                n, inside = carried[way]
                ends = ends_inside(opens[a:b], stays[a:b], inside)
                starts = np.concatenate([[inside], ends[:-1]])
                count = n + np.cumsum(~starts & ~blank[a:b])
                carried[way] = (int(count[-1]), bool(ends[-1]))
                found.append((count, starts, ends))
        kept = {c: batch.column(c) for c in batch.schema.names if c not in ("__opens", "__stays", "__blank")}
        for name, found in (("__outside", states[False]), ("__inside", states[True])):
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            kept[name] = pa.StructArray.from_arrays(columns, ["n", "starts_inside", "ends_inside"])
        yield pa.RecordBatch.from_pydict(kept)


def _opens() -> Column:
    return F.col("value").contains('"') & F.col("value").rlike(OPENS)


def _blank() -> Column:
    return F.col("value").isin("", "\r")


def _with_states(lines: DataFrame, *columns: str) -> DataFrame:
    """The given columns of tagged text lines, with what :func:`_follow_quotes` adds."""
    flags = lines.select(
        "__file", "__start", "__mid", *columns,
        _opens().alias("__opens"),
        (~F.col("value").contains('"') | F.col("value").rlike(STAYS)).alias("__stays"),
        _blank().alias("__blank"),
    )
    kept = "__file string, __start long, __mid long, " + "".join(f"{c} string, " for c in columns)
    return flags.mapInArrow(_follow_quotes, f"{kept}__outside {_STATE}, __inside {_STATE}")


def _before(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _split_starts(lines: DataFrame) -> DataFrame:
    """Of each split: does it start inside a quoted field, how many records start in it, and has one a line break?"""
    ways = ("__outside", "__inside")
    splits = _with_states(lines).groupBy("__file", "__start").agg(
        *[F.max_by(f"{w}.ends_inside", "__mid").alias(f"{w}_ends") for w in ways],
        *[F.struct(F.max(f"{w}.n").alias("n"), F.max(f"{w}.ends_inside").alias("broken")).alias(w) for w in ways],
    )
    earlier = _before(Window.partitionBy("__file").orderBy("__start"))
    opens, stays = F.col("__outside_ends"), F.col("__inside_ends")
    fixed = F.when(opens == stays, F.struct(opens.alias("ends"), F.col("__flips").alias("flips")))
    flips = F.col("__flips") - F.coalesce("__fixed.flips", F.lit(0))
    return (
        splits.withColumn("__flips", F.coalesce(F.sum((opens & ~stays).cast("int")).over(earlier), F.lit(0)))
        .withColumn("__fixed", F.last(fixed, ignorenulls=True).over(earlier))
        .withColumn("__starts_inside", F.coalesce("__fixed.ends", F.lit(False)) != (flips % 2 == 1))
        .withColumn("__way", F.when(F.col("__starts_inside"), F.col("__inside")).otherwise(F.col("__outside")))
        .select("__file", "__start", "__starts_inside", F.col("__way.n").alias("__n"), F.col("__way.broken").alias("__broken"))
    )


def _with_offsets(splits: DataFrame, broadcast_splits: int) -> DataFrame:
    """Splits with the records before them, their file's header as one of these, and the headers up to it.

    Only these few figures of each split are gathered in one place.
    """
    of_file = Window.partitionBy("__file")
    placed = (
        splits.withColumn("__of_file", F.sum("__n").over(of_file))
        .where("__of_file > 0")
        .withColumn("__before", F.coalesce(F.sum("__n").over(_before(Window.orderBy("__file", "__start"))), F.lit(0)))
        .withColumn("__header", F.min("__before").over(of_file) + 1)
        .withColumn("__headers", F.dense_rank().over(Window.orderBy("__file")))
        .drop("__of_file", "__n")
        .checkpoint(eager=True)
    )
    return F.broadcast(placed) if placed.count() <= broadcast_splits else placed


def csv_records(spark: SparkSession, path: str, broadcast_splits: int = MAX_BROADCAST_SPLITS, line_end: str = "\n") -> DataFrame:
    """The records of CSV files as text, without headers: ``line_no`` from 1 in file order, and ``record``.

    Lines end with a line feed, or a carriage return and a line feed. If no file has a line feed,
    lines end with a carriage return. A file's splits are read by
    different tasks. If no line ends inside a quoted field, each is a record. Otherwise another
    pass finds out which splits start inside a field, and the lines of records with line breaks
    are gathered by record; all others stay where they are read.
    """
    checkpoint_dir(spark)
    lines = tag_file_order(spark.read.option("lineSep", line_end).text(path))
    split, number = ["__file", "__start"], (F.col("__record") - F.col("__headers")).alias("line_no")
    counts = lines.groupBy(*split).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"), F.bool_or(_opens() | _blank()).alias("__uneven"),
        F.bool_and(F.col("value").contains("\r") & F.col("value").rlike(r"\r[^\r]")).alias("__returns"),
    ).checkpoint(eager=True)
    if line_end == "\n" and counts.agg(F.bool_and(F.col("__returns") & (F.col("__n") == 1))).first()[0]:
        return csv_records(spark, path, broadcast_splits, "\r")
    if counts.where("__uneven").isEmpty():
        placed = lines.join(_with_offsets(counts, broadcast_splits), split)
        numbered = placed.withColumn("__record", F.col("__before") + F.col("__mid") - F.col("__first") + 1)
        records = numbered.where("__record != __header").select(number, "value")
    else:
        splits = _with_offsets(_split_starts(lines), broadcast_splits)
        found = (
            _with_states(lines, "value").join(splits, split)
            .withColumn("__state", F.when(F.col("__starts_inside"), F.col("__inside")).otherwise(F.col("__outside")))
            .withColumn("__record", F.col("__before") + F.col("__state.n"))
            .where((F.col("__record") != F.col("__header")) & (F.col("__state.starts_inside") | ~_blank()))
            .select(number, "value", "__start", "__mid", "__state")
        )
        in_parts = F.col("__state.starts_inside") | F.col("__state.ends_inside")
        records = found.where(~in_parts).select("line_no", "value")
        if not splits.where("__broken").isEmpty():
            parts = F.array_sort(F.collect_list(F.struct("__start", "__mid", "value")))
            joined = found.where(in_parts).groupBy("line_no").agg(F.array_join(parts["value"], line_end).alias("value"))
            records = records.unionByName(joined)
    text = F.when(F.col("value").endswith("\r"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value"))
    return records.select("line_no", text.alias("record"))


def read_csv_feed(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    required: Sequence[str] | None = None,
    blank_first_header: str | None = None,
    multi_line: bool = True,
    order_name: str | None = "line_no",
    null_markers: bool = True,
) -> DataFrame:
    """Read a CSV feed by header name, all columns as text, with its line numbers.

    ``columns`` maps published header names to column names; headers outside it are
    ignored, and a missing ``required`` header fails the read. The read rule nulls
    reader null markers in every column; without ``null_markers`` only empty fields are null.
    With ``order_name`` None no line numbers are made.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    headers = [_repair_header(c, i, blank_first_header) for i, c in enumerate(raw.columns)]
    required = list(columns) if required is None else list(required)
    missing = [h for h in required if h not in headers]
    if missing:
        raise SchemaError(f"{path}: missing required column(s) {missing}")
    present = [h for h in columns if h in headers]
    rule = read_rule if null_markers else (lambda c: F.when(c != "", c))
    cols = [rule(F.col(f"`{h}`")).alias(columns[h]) for h in present]
    order = [] if order_name is None else [order_name]
    if multi_line:
        fields = ", ".join(f"c{i} string" for i in range(len(headers)))
        parsed = csv_records(spark, path).select("line_no", F.from_csv("record", fields, CSV_READ_OPTIONS).alias("record"))
        named = parsed.select("line_no", "record.*").toDF("__line", *headers)
        return named.select(*[F.col("__line").alias(n) for n in order], *cols)
    renamed = tag_file_order(raw).select(
        *[F.col(f"`{c}`").alias(h) for c, h in zip(raw.columns, headers)], "__file", "__start", "__mid"
    )
    return (line_numbers(renamed, order_name) if order else renamed).select(*order, *cols)
