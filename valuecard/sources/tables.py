"""Reading the raw feeds as tables with a fixed text schema."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from valuecard.plans import hospital as H


class SchemaError(ValueError):
    """A source lacks a required column or holds one with the wrong type."""


def check_text_schema(df: DataFrame, table: str, required: Iterable[str], order_col: str = H.ORDER) -> DataFrame:
    """Fail unless every required column is present, text, and the order column is integral.

    Extra columns are kept on the frame (and later pruned by the projections that use it).
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in fields]
    if missing:
        raise SchemaError(f"{table}: missing required column(s) {missing}")
    wrong = [
        c
        for c in required
        if (c == order_col and not isinstance(fields[c], (T.LongType, T.IntegerType)))
        or (c != order_col and not isinstance(fields[c], T.StringType))
    ]
    if wrong:
        raise SchemaError(f"{table}: column(s) {wrong} must be text ({order_col} an integer)")
    return df


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def read_feed_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw feed stored as Parquet and check its schema."""
    df = spark.read.parquet(path)
    return check_text_schema(df, table, H.REQUIRED_COLUMNS[table])


class Feeds:
    """The five raw inputs of one scorecard build.

    Each table is a DataFrame, or a function returning one; a function is called the first
    time the table is used, so a job reads only the tables it needs.
    """

    def __init__(self, roster, spending, survey, visits, infection):
        self._tables = dict(zip(H.TABLES, (roster, spending, survey, visits, infection)))

    @classmethod
    def read_parquet(cls, spark: SparkSession, root: str, prefix: str = "") -> Feeds:
        """Read ``<root>/<prefix><table>.parquet`` for each of the five tables, when first used."""

        def reader(table: str):
            return lambda: read_feed_table(spark, table_path(root, prefix + table), table)

        return cls(*(reader(t) for t in H.TABLES))

    def table(self, name: str) -> DataFrame:
        value = self._tables[name]
        if not isinstance(value, DataFrame):
            value = value()
            self._tables[name] = value
        return value

    @property
    def roster(self) -> DataFrame:
        return self.table(H.ROSTER)

    @property
    def spending(self) -> DataFrame:
        return self.table(H.SPENDING)

    @property
    def survey(self) -> DataFrame:
        return self.table(H.SURVEY)

    @property
    def visits(self) -> DataFrame:
        return self.table(H.VISITS)

    @property
    def infection(self) -> DataFrame:
        return self.table(H.INFECTION)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(t, self.table(t)) for t in H.TABLES]
