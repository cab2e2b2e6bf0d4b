"""Outliers among peers, firmness of ranks and linkage of lost ids, against plain versions."""

from __future__ import annotations

import random
from statistics import median

import pytest

from valuecard.operators.medians import group_medians
from valuecard.plans import hospital as H
from valuecard.plans import linkage
from valuecard.plans.linkage import facility_linkage, fitting_names
from valuecard.sources.tables import Feeds


def test_group_medians(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, 1, 2]), rng.choice([None, *range(9)])) for _ in range(3000)]
    rows += [("d", 1, 5), ("e", 1, 5), ("e", 1, 6), ("f", 1, None)]
    want = {}
    for a, b, v in rows:
        if None not in (a, b, v):
            want.setdefault((a, b), []).append(v)
    df = spark.createDataFrame(rows, "a string, b long, v long").repartition(6)
    got = {(r["a"], r["b"]): r["median"] for r in group_medians(df, ["a", "b"], "v").collect()}
    assert got == {k: median(v) for k, v in want.items()}


MASTER = "facility_id string, hospital_type string, mspb double, readmission_rate double, hai_sir_avg double"


def edits(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


@pytest.fixture(scope="module")
def names():
    """Made-up hospital names, some of them mistyped."""
    rng = random.Random(7)
    words = ["general", "hospital", "saint", "medical", "center", "of", "é", "bay", "clinic", "north"]
    out = set()
    for _ in range(60):
        name = " ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 3, 4, 12])))
        for _ in range(rng.choice([1, 2, 3])):
            mistyped = list(name)
            for _ in range(rng.choice([0, 1, 2, 4])):
                at = rng.randrange(len(mistyped) + 1)
                mistyped[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "yz"])
            out.add("".join(mistyped).strip())
    return sorted(out - {""})


def test_all_fitting_names_are_found(spark, names):
    rows = spark.createDataFrame([("f", "TX", n) for n in names], "feed string, state string, name string")
    found = {(r["name"], r["other"]): r["difference"] for r in fitting_names(rows, rows).collect()}
    want = {(a, b): edits(a, b) / max(len(a), len(b)) for a in names for b in names if abs(len(a) - len(b)) <= 9}
    assert found == {pair: d for pair, d in want.items() if d <= 0.1}


def named_feeds(spark, roster, lines):
    """A roster and a spending feed of ids, names and states; the other feeds are empty."""
    columns = lambda table: [c for c in H.REQUIRED_COLUMNS[table] if c not in (H.ORDER, "facility_id", "facility_name", "state")]

    def feed(table, rows):
        df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)], "row_no long, facility_id string, facility_name string, state string")
        return df.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in columns(table)])

    return Feeds(feed(H.ROSTER, roster), feed(H.SPENDING, lines), *(feed(t, []) for t in H.MEASURE_TABLES if t != H.SPENDING))


def test_linkage_of_lost_ids(spark):
    # Made-up facilities: id, name, state.
    roster = [("0000000001", "Saint Mary General Hospital", "TX"), ("0000000002", "Saint Mary General Hospital", "OK"),
              ("0000000003", "Twin Hill Clinic", "TX"), ("0000000004", "Twin Hill  clinic ", "TX"), ("0000000005", "Bay", "TX"),
              ("0000000006", "Bay", " ca"), ("0000000007", "Reporting Hospital", "TX")]
    lines = [("A", "SAINT Mary Generall Hospital", "tx "), ("A", "Bay", "TX"), ("B", "twin hill clinic", "TX"), ("C", "Bay", "TX"),
             ("D", "Bay", "CA"), ("E", "Bay", "CA"), ("F", None, "TX"), ("G", "Reporting Hospital", "TX"), ("0000000007.0", "x", "TX"), ("H", "Bay", "Not Available")]
    got = {r["facility_id"]: tuple(r)[2:] for r in facility_linkage(named_feeds(spark, roster, lines)).collect()}
    assert got == {
        "A": ("linked", "0000000001", pytest.approx(1 / 28)), "B": ("ambiguous", None, None), "C": ("linked", "0000000005", 0.0),
        "D": ("ambiguous", None, None), "E": ("ambiguous", None, None), "F": ("none", None, None), "G": ("none", None, None), "H": ("none", None, None),
    }


def test_only_names_without_an_equal_one_are_compared_with_all(spark, monkeypatch):
    # Made-up facilities. The last id fits the second one as well as the first id does.
    names = ["Long Pine Medical Center East", "Lang Pine Medical Center East", *(f"Long Pine Medical Center {n}" for n in ("North", "South", "West"))]
    roster = [(f"000000000{i}", n, "TX") for i, n in enumerate(names)]
    lines = [(f"L{i}", n, "TX") for i, n in enumerate(names) if i != 1] + [("L9", "Lang Pine Medical Center Eost", "TX")]
    compared = []

    def counted(wanted, offered):
        compared.append((wanted.count(), offered.count()))
        return fitting_names(wanted, offered)

    monkeypatch.setattr(linkage, "fitting_names", counted)
    got = {r["facility_id"]: (r["status"], r["linked_id"]) for r in facility_linkage(named_feeds(spark, roster, lines)).collect()}
    assert got == {**{f"L{i}": ("linked", f"000000000{i}") for i in (0, 2, 3, 4)}, "L9": ("ambiguous", None)}
    # Five facilities are offered to each of four feeds.
    assert compared == [(1, 20), (5, 1)]
