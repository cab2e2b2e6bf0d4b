"""The scorecard's queries restated in DuckDB SQL over the raw tables.

Each constant is a complete statement over views named after the five raw tables. It is a
second, independent statement of what the Spark job of the same name returns, written
with plain SQL idioms (window ``row_number`` for "first", ``quantile_cont`` for the
cutoff), and the test suite compares the two.
"""

from __future__ import annotations

from valuecard.functions.numbers import NUMBER_PATTERN
from valuecard.functions.regions import CENSUS_REGIONS
from valuecard.functions.text import MISSING_TOKENS, READ_NULL_TOKENS, WHITESPACE
from valuecard.plans import hospital as H


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(items) -> str:
    return ", ".join(_q(i) for i in items)


_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_READ = _list(READ_NULL_TOKENS)
_MISSING = _list(MISSING_TOKENS)
_PATTERN = NUMBER_PATTERN.lstrip("^").rstrip("$")


def read(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_READ}) THEN NULL ELSE {x} END)"


def trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def clean(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_READ}) THEN NULL WHEN {trim(x)} IN ({_MISSING}) THEN NULL ELSE {trim(x)} END)"


def num_of_clean(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_PATTERN}') AND NOT isinf(TRY_CAST({c} AS DOUBLE)) "
        f"THEN TRY_CAST({c} AS DOUBLE) END)"
    )


def num(x: str) -> str:
    return num_of_clean(clean(x))


def fid(x: str = "facility_id") -> str:
    return f"regexp_replace({clean(x)}, '\\.0$', '')"


def padded(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') AND length({x}) < 10 THEN lpad({x}, 10, '0') ELSE {x} END)"


def rfid(x: str = "facility_id") -> str:
    return padded(fid(x))


def region(x: str) -> str:
    arms = " ".join(f"WHEN {trim(x)} IN ({_list(codes)}) THEN {_q(r)}" for r, codes in CENSUS_REGIONS.items())
    return f"(CASE {arms} ELSE 'Other' END)"


def _round(x: str, d: int, even: bool) -> str:
    y = f"(({x}) * {10 ** d}.0)"
    fl = f"floor({y})"
    half = f"(CASE WHEN {fl} % 2 = 0 THEN {fl} ELSE {fl} + 1 END)" if even else f"(CASE WHEN {y} > 0 THEN {fl} + 1 ELSE {fl} END)"
    return f"((CASE WHEN abs({y} - {fl} - 0.5) < 1e-9 * {10 ** d} THEN {half} ELSE round_even({y}, 0) END) / {10 ** d}.0)"


def half_even(x: str, d: int) -> str:
    return _round(x, d, True)


def half_up(x: str, d: int) -> str:
    return _round(x, d, False)


def mean3(x: str) -> str:
    """Mean of 3-decimal values as whole thousandths."""
    k = f"round_even(({x}) * 1000.0, 0)"
    return f"(CAST(sum({k}) AS DOUBLE) / CAST(count({k}) AS DOUBLE) / 1000.0)"


_TEXT = H.ROSTER_TEXT


def _loads(idf=fid) -> str:
    """CTEs: roster, spending, experience, readmission, infection, joined."""
    text = ", ".join(f"{read(c)} AS {c}" for c in _TEXT)
    sirs = ", ".join(f"avg(CASE WHEN m = {_q(m)} THEN v END) AS {c}" for m, c in zip(H.SIR_MEASURES, H.SIR_COLUMNS))
    cnt = " + ".join(f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)" for c in H.SIR_COLUMNS)
    tot = " + ".join(f"coalesce({c}, 0.0)" for c in H.SIR_COLUMNS)
    return f"""
roster_lines AS (
  SELECT row_no, {idf()} AS facility_id, {text}, {num('hospital_overall_rating')} AS hospital_overall_rating
  FROM facility_roster),
roster AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY row_no) AS rn
    FROM roster_lines WHERE facility_id IS NOT NULL) WHERE rn = 1),
spending AS (
  SELECT facility_id, avg(score) AS mspb FROM (
    SELECT {idf()} AS facility_id, {num('score')} AS score FROM spending_feed
    WHERE {trim('measure_id')} = 'MSPB-1')
  WHERE facility_id IS NOT NULL GROUP BY facility_id),
survey_lines AS (
  SELECT row_no, hcahps_measure_id AS m, {idf()} AS facility_id,
         {num('patient_survey_star_rating')} AS star, {num('number_of_completed_surveys')} AS surveys
  FROM survey_feed WHERE hcahps_measure_id IN ('{H.OVERALL_STAR}', '{H.RECOMMEND_STAR}')),
survey_first AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, m ORDER BY row_no) AS rn
  FROM survey_lines WHERE facility_id IS NOT NULL),
experience AS (
  SELECT facility_id,
         coalesce(max(CASE WHEN m = '{H.OVERALL_STAR}' THEN star END),
                  max(CASE WHEN m = '{H.RECOMMEND_STAR}' THEN star END)) AS experience_star,
         max(CASE WHEN m = '{H.OVERALL_STAR}' THEN surveys END) AS completed_surveys,
         max(CASE WHEN m = '{H.RECOMMEND_STAR}' THEN star END) AS recommend_star
  FROM survey_first WHERE rn = 1 GROUP BY facility_id),
visit_lines AS (
  SELECT row_no, {idf()} AS facility_id, {num('score')} AS score, {clean('compared_to_national')} AS label
  FROM visits_feed WHERE {trim('measure_id')} = 'Hybrid_HWR'),
visit_labels AS (
  SELECT facility_id, label FROM (
    SELECT facility_id, label, row_number() OVER (PARTITION BY facility_id ORDER BY row_no) AS rn
    FROM visit_lines WHERE facility_id IS NOT NULL AND label IS NOT NULL) WHERE rn = 1),
readmission AS (
  SELECT r.facility_id, r.readmission_rate, l.label AS readmission_vs_national FROM (
    SELECT facility_id, avg(score) AS readmission_rate FROM visit_lines
    WHERE facility_id IS NOT NULL GROUP BY facility_id) r
  LEFT JOIN visit_labels l USING (facility_id)),
infection_wide AS (
  SELECT facility_id, {sirs} FROM (
    SELECT measure_id AS m, {idf()} AS facility_id, {num('score')} AS v FROM infection_feed
    WHERE measure_id IN ({_list(H.SIR_MEASURES)}))
  WHERE facility_id IS NOT NULL GROUP BY facility_id),
infection AS (
  SELECT facility_id, ({tot}) / ({cnt}) AS hai_sir_avg, CAST({cnt} AS BIGINT) AS hai_sir_count
  FROM infection_wide WHERE ({cnt}) > 0),
joined AS (
  SELECT r.facility_id, {", ".join("r." + c for c in _TEXT)}, r.hospital_overall_rating,
         s.mspb, e.experience_star, e.completed_surveys, e.recommend_star,
         v.readmission_rate, v.readmission_vs_national, i.hai_sir_avg, i.hai_sir_count, r.row_no AS roster_order
  FROM roster r
  LEFT JOIN spending s USING (facility_id)
  LEFT JOIN experience e USING (facility_id)
  LEFT JOIN readmission v USING (facility_id)
  LEFT JOIN infection i USING (facility_id))"""


def _master(idf=fid) -> str:
    """CTEs up to ``master`` (28 columns plus roster_order)."""
    return _loads(idf) + f""",
bounds AS (
  SELECT min(readmission_rate) AS rmin, max(readmission_rate) AS rmax,
         min(hai_sir_avg) AS hmin, max(hai_sir_avg) AS hmax FROM joined),
components AS (
  SELECT j.*, {region('j.state')} AS region, j.hospital_type AS size_proxy,
         j.experience_star / 5.0 * 100.0 AS exp_n,
         CASE WHEN b.rmax > b.rmin THEN (b.rmax - j.readmission_rate) / (b.rmax - b.rmin) * 100.0 END AS read_n,
         CASE WHEN b.hmax > b.hmin THEN (b.hmax - j.hai_sir_avg) / (b.hmax - b.hmin) * 100.0 END AS hai_n
  FROM joined j, bounds b),
quality AS (
  SELECT *,
    CAST((CASE WHEN exp_n IS NULL THEN 0 ELSE 1 END) + (CASE WHEN read_n IS NULL THEN 0 ELSE 1 END)
         + (CASE WHEN hai_n IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS quality_components
  FROM components),
valued AS (
  SELECT *, CASE WHEN quality_components > 0 THEN
      (coalesce(exp_n, 0.0) + coalesce(read_n, 0.0) + coalesce(hai_n, 0.0)) / quality_components END AS quality
  FROM quality),
scored AS (
  SELECT *, CASE WHEN mspb > 0 AND quality IS NOT NULL THEN quality / mspb END AS value_score FROM valued),
cutoff AS (SELECT quantile_cont(value_score, 0.2) AS cutoff, count(value_score) AS n FROM scored),
master AS (
  SELECT s.facility_id, {", ".join("s." + c for c in _TEXT)}, s.hospital_overall_rating, s.mspb,
         s.experience_star, s.completed_surveys, s.recommend_star, s.readmission_rate,
         s.readmission_vs_national, s.hai_sir_avg, s.hai_sir_count, s.region, s.size_proxy,
         s.exp_n, s.read_n, s.hai_n, s.quality, s.quality_components, s.value_score,
         CASE WHEN s.experience_star <= 2 AND s.mspb > CAST(1.10 AS DOUBLE) THEN '{H.HIGH_SPEND}'
              WHEN s.value_score <= c.cutoff THEN '{H.LOW_VALUE}'
              ELSE '{H.OK}' END AS focus_flag,
         s.roster_order
  FROM scored s, cutoff c)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


_MASTER_COLS = ", ".join(H.MASTER_COLUMNS)
_JOINED_COLS = ", ".join(H.JOINED_COLUMNS)

# ------------------------------------------------------------------------------ cleaning

_FEED_UNION = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, CAST(row_no AS BIGINT) AS row_no, facility_id AS facility_id_raw, {fid()} AS facility_id FROM {t}"
    for t in H.TABLES
)
CLEAN_IDS_SQL = _FEED_UNION

KEY_REPAIR_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, CAST(row_no AS BIGINT) AS row_no, {rfid()} AS facility_id FROM {t}" for t in H.TABLES
)

CLEAN_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{f.table}' AS feed, CAST(row_no AS BIGINT) AS row_no, {num(f.score_col)} AS value FROM {f.table}"
    for f in H.MEASURE_FEEDS
)

# --------------------------------------------------------------------------------- loads

ROSTER_LOAD_SQL = _with(_loads(), f"SELECT {', '.join(H.ROSTER_COLUMNS)} FROM roster")
SPENDING_LOAD_SQL = _with(_loads(), "SELECT facility_id, mspb FROM spending")
EXPERIENCE_LOAD_SQL = _with(
    _loads(), "SELECT facility_id, experience_star, completed_surveys, recommend_star FROM experience"
)
READMISSION_LOAD_SQL = _with(
    _loads(), "SELECT facility_id, readmission_rate, readmission_vs_national FROM readmission"
)
INFECTION_LOAD_SQL = _with(_loads(), "SELECT facility_id, hai_sir_avg, hai_sir_count FROM infection")
INFECTION_PIVOT_SQL = _with(
    _loads(),
    f"SELECT facility_id, {', '.join(H.SIR_COLUMNS)} FROM infection_wide WHERE "
    + " OR ".join(f"{c} IS NOT NULL" for c in H.SIR_COLUMNS),
)


def _period(feed: H.MeasureFeed, where: str) -> str:
    def first(col: str) -> str:
        return (
            f"coalesce((SELECT {clean(col)} FROM {feed.table} WHERE {where} AND {clean(col)} IS NOT NULL "
            f"ORDER BY row_no LIMIT 1), '')"
        )

    return f"SELECT '{feed.name}' AS feed, {first('start_date')} AS start_date, {first('end_date')} AS end_date"


def _measure_where(feed: H.MeasureFeed) -> str:
    if feed.trimmed_match:
        return f"{trim(feed.measure_col)} IN ({_list(feed.used_ids)})"
    return f"{feed.measure_col} IN ({_list(feed.used_ids)})"


_PERIODS = " UNION ALL ".join(_period(f, _measure_where(f)) for f in H.MEASURE_FEEDS)
MEASURE_PERIODS_SQL = (
    f"SELECT feed, start_date, end_date, start_date || ' to ' || end_date AS period FROM ({_PERIODS})"
)

# -------------------------------------------------------------------------------- master

JOINED_MEASURES_SQL = _with(_loads(), f"SELECT {_JOINED_COLS} FROM joined")
CENSUS_REGION_SQL = _with(_loads(), f"SELECT facility_id, state, {region('state')} AS region FROM roster")
SCALED_COMPONENTS_SQL = _with(_master(), "SELECT facility_id, exp_n, read_n, hai_n FROM scored")
VALUE_SCORES_SQL = _with(_master(), "SELECT facility_id, quality, quality_components, value_score FROM scored")
VALUE_CUTOFF_SQL = _with(_master(), "SELECT CAST(n AS BIGINT) AS scored, cutoff FROM cutoff")
FOCUS_FLAGS_SQL = _with(_master(), "SELECT facility_id, focus_flag FROM master")
MASTER_BUILD_SQL = _with(_master(), f"SELECT {_MASTER_COLS} FROM master")
REPAIRED_SCORECARD_SQL = _with(_master(rfid), f"SELECT {_MASTER_COLS} FROM master")

# ------------------------------------------------------------------------------- reports


def _bench(group: str, src: str = "master") -> str:
    means = ", ".join(f"avg({s}) AS {o}" for o, s in H.BENCHMARK_MEANS)
    rounded = ", ".join(f"{half_even(o, 3)} AS {o}" for o, _ in H.BENCHMARK_MEANS)
    return _with(
        _master()
        + f""",
g AS (SELECT {group}, CAST(count(*) AS BIGINT) AS hospitals, {means}
      FROM {src} WHERE {group} IS NOT NULL GROUP BY {group})""",
        f"""SELECT {group}, hospitals, {rounded},
  CASE WHEN avg_value IS NOT NULL THEN CAST(rank() OVER (ORDER BY avg_value DESC NULLS LAST) AS BIGINT) END AS rank
FROM g""",
    )


STATE_BENCHMARKS_SQL = _bench("state")
REGION_BENCHMARKS_SQL = _bench("region")
TYPE_BENCHMARKS_SQL = _bench("hospital_type")
OWNERSHIP_BENCHMARKS_SQL = _bench("hospital_ownership")

RUN_SUMMARY_SQL = _with(
    _master() + f", periods AS ({MEASURE_PERIODS_SQL})",
    f"""SELECT
  (SELECT period FROM periods WHERE feed = 'spending') AS mspb_period,
  (SELECT period FROM periods WHERE feed = 'survey') AS hcahps_period,
  (SELECT period FROM periods WHERE feed = 'readmission') AS readm_period,
  (SELECT period FROM periods WHERE feed = 'infection') AS hai_period,
  (SELECT CAST(count(DISTINCT facility_id) AS BIGINT) FROM master) AS hospital_count,
  (SELECT CAST(count(value_score) AS BIGINT) FROM master) AS value_count,
  (SELECT CAST(count(*) AS BIGINT) FROM master WHERE focus_flag <> '{H.OK}') AS focus_count""",
)

FOCUS_LIST_SQL = _with(
    _master(),
    f"""SELECT CAST(row_number() OVER (ORDER BY focus_flag, value_score NULLS LAST, roster_order) AS BIGINT) AS position,
  {", ".join(H.FOCUS_COLUMNS)} FROM master WHERE focus_flag <> '{H.OK}'""",
)

def _detail() -> str:
    def lines(table: str, measure: str, score: str) -> str:
        return f"SELECT '{table}' AS feed, upper({clean(measure)}) AS measure, {fid()} AS facility_id, row_no, {num(score)} AS value FROM {table}"

    stars = lines("survey_feed", "hcahps_measure_id", "patient_survey_star_rating")
    return f"""detail AS (SELECT * FROM (
  SELECT * EXCLUDE (row_no) FROM ({stars}) WHERE suffix(measure, '_STAR_RATING')
    QUALIFY row_number() OVER (PARTITION BY facility_id, measure ORDER BY row_no) = 1
  UNION ALL BY NAME
  SELECT feed, measure, facility_id, round(avg(value), 6) AS value
  FROM ({lines("visits_feed", "measure_id", "score")} UNION ALL {lines("infection_feed", "measure_id", "score")})
  WHERE measure IS NOT NULL AND (feed = 'visits_feed' OR suffix(measure, '_SIR')) GROUP BY ALL)
WHERE value IS NOT NULL AND facility_id IN (SELECT facility_id FROM master))"""


FOCUS_DETAIL_SQL = _with(
    _master() + ",\n" + _detail(),
    f"""SELECT a.facility_id, a.feed, a.measure, a.value, CAST(count(b.facility_id) AS BIGINT) AS others,
  avg(CAST(CASE WHEN a.feed = 'survey_feed' THEN b.value > a.value ELSE b.value < a.value END AS INT)) AS better_share
FROM detail a LEFT JOIN detail b ON a.feed = b.feed AND a.measure = b.measure AND a.facility_id <> b.facility_id
WHERE a.facility_id IN (SELECT facility_id FROM master WHERE focus_flag <> '{H.OK}')
GROUP BY ALL""",
)

FOCUS_BREAKDOWN_SQL = _with(
    _master(),
    f"""SELECT l.focus_flag, CAST(count(m.facility_id) AS BIGINT) AS facilities
FROM (VALUES {", ".join(f"({_q(f)})" for f in H.FLAGS)}) l(focus_flag)
LEFT JOIN master m USING (focus_flag) GROUP BY l.focus_flag""",
)

STATE_FOCUS_COUNTS_SQL = _with(
    _master(),
    f"""SELECT state, CAST(count(*) AS BIGINT) AS hospitals,
  CAST(count(*) FILTER (WHERE focus_flag = '{H.HIGH_SPEND}') AS BIGINT) AS high_spend,
  CAST(count(*) FILTER (WHERE focus_flag = '{H.LOW_VALUE}') AS BIGINT) AS low_value,
  CAST(count(*) FILTER (WHERE focus_flag = '{H.OK}') AS BIGINT) AS ok,
  CAST(count(value_score) AS BIGINT) AS scored
FROM master WHERE state IS NOT NULL GROUP BY state""",
)

COMPONENT_COVERAGE_SQL = _with(
    _master(),
    """SELECT state, CAST(count(*) AS BIGINT) AS hospitals, CAST(count(mspb) AS BIGINT) AS with_spending,
  CAST(count(experience_star) AS BIGINT) AS with_experience, CAST(count(readmission_rate) AS BIGINT) AS with_readmission,
  CAST(count(hai_sir_avg) AS BIGINT) AS with_infection,
  CAST(count(*) FILTER (WHERE quality_components >= 1) AS BIGINT) AS with_quality,
  CAST(count(value_score) AS BIGINT) AS scored
FROM master WHERE state IS NOT NULL GROUP BY state""",
)

BEST_VALUE_STATES_SQL = _with(
    _loads()
    + """,
v AS (
  SELECT r.state, CASE WHEN s.mspb > 0 AND e.experience_star IS NOT NULL
                       THEN e.experience_star / 5.0 * 100.0 / s.mspb END AS value
  FROM roster r LEFT JOIN spending s USING (facility_id) LEFT JOIN experience e USING (facility_id)),
g AS (SELECT state, CAST(count(*) AS BIGINT) AS hospitals, CAST(count(value) AS BIGINT) AS scored,
             avg(value) AS avg_value FROM v WHERE state IS NOT NULL GROUP BY state)""",
    f"""SELECT state, hospitals, scored, {half_even('avg_value', 3)} AS avg_value,
  CASE WHEN avg_value IS NOT NULL THEN CAST(rank() OVER (ORDER BY avg_value DESC NULLS LAST) AS BIGINT) END AS rank
FROM g""",
)

# -------------------------------------------------------------------------------- audits


def _status(x: str) -> str:
    c = clean(x)
    return f"(CASE WHEN {c} IS NULL THEN 'missing' WHEN {num_of_clean(c)} IS NOT NULL THEN 'parsed' ELSE 'malformed' END)"


FEED_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f.table}' AS feed, measure_id, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT fid) AS BIGINT) AS facilities, CAST(count(*) FILTER (WHERE fid IS NULL) AS BIGINT) AS null_ids,
  CAST(count(*) FILTER (WHERE status = 'parsed') AS BIGINT) AS parsed,
  CAST(count(*) FILTER (WHERE status = 'missing') AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE status = 'malformed') AS BIGINT) AS malformed,
  min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT {f.measure_col} AS measure_id, {fid()} AS fid, {_status(f.score_col)} AS status, {num(f.score_col)} AS v
      FROM {f.table}) GROUP BY measure_id"""
    for f in H.MEASURE_FEEDS
)

BAD_ROW_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{f.table}' AS feed, CAST(row_no AS BIGINT) AS row_no, facility_id AS facility_id_raw,
  {f.score_col} AS score_raw,
  CASE WHEN {fid()} IS NULL THEN 'no_id' WHEN {_status(f.score_col)} = 'malformed' THEN 'malformed_score'
       WHEN {_status(f.score_col)} = 'missing' THEN 'missing_score' END AS reason
  FROM {f.table} WHERE {_measure_where(f)}) WHERE reason IS NOT NULL"""
    for f in H.MEASURE_FEEDS
)


def _repeats(table: str) -> str:
    cols = ", ".join(c for c in H.RAW_COLUMNS[table] if c != "row_no")
    return f"""SELECT '{table}' AS feed, CAST(min(row_no) AS BIGINT) AS first_row_no, CAST(count(*) AS BIGINT) AS copies
FROM {table} GROUP BY {cols} HAVING count(*) >= 2"""


REPEATED_FEED_ROWS_SQL = " UNION ALL ".join(_repeats(t) for t in H.TABLES)

ROSTER_DUPLICATES_SQL = f"""SELECT facility_id, CAST(count(*) AS BIGINT) AS lines, CAST(min(row_no) AS BIGINT) AS kept_row_no,
  list_sort(list(CAST(row_no AS BIGINT)))[2:] AS dropped_row_nos
FROM (SELECT {fid()} AS facility_id, row_no FROM facility_roster) WHERE facility_id IS NOT NULL
GROUP BY facility_id HAVING count(*) >= 2"""

NEAR_MISS_MEASURES_SQL = " UNION ALL ".join(
    f"""SELECT '{f.table}' AS feed, measure_id, intended, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT {f.measure_col} AS measure_id,
    CASE {" ".join(f"WHEN upper({trim(f.measure_col)}) = upper({_q(u)}) THEN {_q(u)}" for u in f.used_ids)} END AS intended
  FROM {f.table} WHERE {f.measure_col} IS NOT NULL AND NOT coalesce({_measure_where(f)}, false))
WHERE intended IS NOT NULL GROUP BY measure_id, intended"""
    for f in H.MEASURE_FEEDS
)

ORPHAN_FEED_IDS_SQL = _with(
    _loads()
    + f""",
rr AS (SELECT DISTINCT {padded('facility_id')} AS rid FROM roster),
lines AS ({" UNION ALL ".join(f"SELECT '{t}' AS feed, {fid()} AS facility_id FROM {t}" for t in H.MEASURE_TABLES)})""",
    f"""SELECT l.feed, l.facility_id, CAST(count(*) AS BIGINT) AS lines,
  bool_or(rr.rid IS NOT NULL) AS repairable
FROM lines l LEFT JOIN rr ON rr.rid = {padded('l.facility_id')}
WHERE l.facility_id IS NOT NULL AND l.facility_id NOT IN (SELECT facility_id FROM roster)
GROUP BY l.feed, l.facility_id""",
)


def _audit(mode: str, idf) -> str:
    loads = _loads(idf)
    parts = []
    for feed, cte in (("spending", "spending"), ("survey", "experience"), ("readmission", "readmission"), ("infection", "infection")):
        parts.append(
            f"""SELECT '{feed}' AS feed, '{mode}' AS mode,
  CAST((SELECT count(*) FROM roster r WHERE r.facility_id IN (SELECT facility_id FROM {cte})) AS BIGINT) AS matched,
  CAST((SELECT count(*) FROM roster r WHERE r.facility_id NOT IN (SELECT facility_id FROM {cte})) AS BIGINT) AS roster_only,
  CAST((SELECT count(*) FROM {cte} f WHERE f.facility_id NOT IN (SELECT facility_id FROM roster)) AS BIGINT) AS feed_only"""
        )
    return f"(WITH {loads}\n{' UNION ALL '.join(parts)})"


JOIN_AUDIT_SQL = f"SELECT * FROM {_audit('as_is', fid)} UNION ALL SELECT * FROM {_audit('padded', rfid)}"


def _date(x: str) -> str:
    c = clean(x)
    return f"""(CASE
  WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')
  WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({c}, '%m-%d-%Y')
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END)"""


def _stale(f: H.MeasureFeed) -> str:
    per = _period(f, _measure_where(f))
    return f"""SELECT '{f.name}' AS feed, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL AND s = ps AND e = pe) AS BIGINT) AS in_period,
  CAST(count(*) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL AND NOT coalesce(s = ps AND e = pe, false)) AS BIGINT) AS other_period,
  CAST(count(*) FILTER (WHERE s IS NULL OR e IS NULL) AS BIGINT) AS no_date
FROM (SELECT {_date('start_date')} AS s, {_date('end_date')} AS e FROM {f.table} WHERE {_measure_where(f)}) l,
     (SELECT {_date('start_date')} AS ps, {_date('end_date')} AS pe FROM ({per})) p"""


STALE_PERIOD_ROWS_SQL = " UNION ALL ".join(_stale(f) for f in H.MEASURE_FEEDS)

# ------------------------------------------------------------------------------- serving

_SERVING_CTE = _master() + f""",
serving AS (
  SELECT facility_id, facility_name, state, hospital_ownership, hospital_type,
         {", ".join(f"{half_even(c, 3)} AS {c}" for c in H.SERVING_NUMBERS)}, focus_flag, roster_order
  FROM master)"""

SERVING_TABLE_SQL = _with(_SERVING_CTE, f"SELECT {', '.join(H.SERVING_COLUMNS)} FROM serving")


def _kpis(where: str = "TRUE", rnd=half_up) -> str:
    return f"""SELECT CAST(count(*) AS BIGINT) AS hospitals, CAST(count(value_score) AS BIGINT) AS scored,
  {rnd(mean3('CASE WHEN value_score IS NOT NULL THEN experience_star END'), 2)} AS avg_exp,
  {rnd(mean3('CASE WHEN value_score IS NOT NULL THEN mspb END'), 3)} AS avg_mspb,
  {rnd(mean3('value_score'), 1)} AS avg_value
FROM serving WHERE {where}"""


BASELINE_KPIS_SQL = _with(
    _SERVING_CTE,
    f"""SELECT k.*, (SELECT CAST(count(*) AS BIGINT) FROM serving WHERE focus_flag <> '{H.OK}') AS focus
FROM ({_kpis(rnd=half_even)}) k""",
)

_TX = "state = 'TX' AND hospital_type = 'Acute Care'"
FILTERED_KPIS_SQL = _with(_SERVING_CTE, _kpis(_TX))
DASHBOARD_REFRESH_SQL = FILTERED_KPIS_SQL
SCATTER_SERIES_SQL = _with(
    _SERVING_CTE, f"SELECT facility_id, facility_name, mspb, quality FROM serving WHERE {_TX} AND value_score IS NOT NULL"
)
NAME_SEARCH_SQL = _with(
    _SERVING_CTE,
    "SELECT facility_id, facility_name FROM serving WHERE contains(lower(coalesce(facility_name, '')), 'medical')",
)
CROSS_FILTER_SQL = _with(
    _SERVING_CTE, _kpis(f"facility_id IN (SELECT facility_id FROM master WHERE focus_flag <> '{H.OK}')")
)

TOP_STATES_SQL = _with(
    _SERVING_CTE
    + f""",
g AS (SELECT state, {mean3('value_score')} AS avg_value, min(roster_order) AS first_seen FROM serving
      WHERE value_score IS NOT NULL AND state IS NOT NULL AND state <> '' GROUP BY state)""",
    """SELECT CAST(row_number() OVER (ORDER BY avg_value DESC, first_seen) AS BIGINT) AS rank, state, avg_value
FROM g ORDER BY avg_value DESC, first_seen LIMIT 15""",
)

TOP_STATES_BY_OWNERSHIP_SQL = _with(
    _SERVING_CTE
    + f""",
g AS (SELECT hospital_ownership AS ownership, state, {mean3('value_score')} AS avg_value, min(roster_order) AS first_seen
      FROM serving WHERE value_score IS NOT NULL AND state IS NOT NULL AND state <> ''
        AND hospital_ownership IS NOT NULL AND hospital_ownership <> '' GROUP BY hospital_ownership, state),
r AS (SELECT *, row_number() OVER (PARTITION BY ownership ORDER BY avg_value DESC, first_seen) AS rank FROM g)""",
    "SELECT ownership, CAST(rank AS BIGINT) AS rank, state, avg_value FROM r WHERE rank <= 15",
)


def _fixed(x: str, d: int) -> str:
    """Fixed decimals by the exact decimal expansion of the double, halves away from zero."""
    exact = f"CAST(printf('%.25f', abs({x})) AS DECIMAL(38, 25))"
    rounded = f"(CASE WHEN {x} < 0 THEN -1 ELSE 1 END) * CAST(round({exact}, {d}) AS DOUBLE)"
    return f"coalesce(format('{{:.{d}f}}', {rounded} + 0.0), '-')"


TABLE_PAGE_SQL = _with(
    _SERVING_CTE,
    f"""SELECT CAST(row_number() OVER (ORDER BY roster_order) AS BIGINT) AS position,
  coalesce(facility_name, '') AS facility_name, coalesce(state, '') AS state,
  coalesce(hospital_ownership, '') AS hospital_ownership, coalesce(hospital_type, '') AS hospital_type,
  {_fixed('experience_star', 1)} AS experience_star, {_fixed('mspb', 3)} AS mspb,
  {_fixed('quality', 1)} AS quality, {_fixed('value_score', 1)} AS value_score,
  coalesce(focus_flag, '') AS focus_flag
FROM serving ORDER BY roster_order LIMIT 400""",
)

FACET_VALUES_SQL = _with(
    _SERVING_CTE
    + """,
f AS (SELECT DISTINCT 'state' AS facet, state AS value FROM serving WHERE state IS NOT NULL
      UNION SELECT DISTINCT 'ownership', hospital_ownership FROM serving WHERE hospital_ownership IS NOT NULL
      UNION SELECT DISTINCT 'type', hospital_type FROM serving WHERE hospital_type IS NOT NULL)""",
    "SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS BIGINT) AS position FROM f",
)

FACET_KPI_CUBE_SQL = _with(
    _SERVING_CTE,
    f"""SELECT state, ownership, type, hospitals, scored, avg_exp, avg_mspb, avg_value FROM (
SELECT CASE WHEN grouping(state) = 0 THEN state ELSE '' END AS state,
       CASE WHEN grouping(hospital_ownership) = 0 THEN hospital_ownership ELSE '' END AS ownership,
       CASE WHEN grouping(hospital_type) = 0 THEN hospital_type ELSE '' END AS type,
       CAST(count(*) AS BIGINT) AS hospitals, CAST(count(value_score) AS BIGINT) AS scored,
       {half_up(mean3('CASE WHEN value_score IS NOT NULL THEN experience_star END'), 2)} AS avg_exp,
       {half_up(mean3('CASE WHEN value_score IS NOT NULL THEN mspb END'), 3)} AS avg_mspb,
       {half_up(mean3('value_score'), 1)} AS avg_value,
       grouping(state) AS gs, grouping(hospital_ownership) AS go, grouping(hospital_type) AS gt,
       state AS s0, hospital_ownership AS o0, hospital_type AS t0
FROM serving GROUP BY CUBE (state, hospital_ownership, hospital_type))
WHERE (gs = 1 OR coalesce(s0, '') <> '') AND (go = 1 OR coalesce(o0, '') <> '') AND (gt = 1 OR coalesce(t0, '') <> '')""",
)

# ---------------------------------------------------------------------------- estimates

APPROX_FACILITY_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT {fid()}) AS BIGINT) AS facilities FROM {t}"
    for t in H.TABLES
)

def _completeness() -> str:
    parts, joins = [], []
    values = {"spending": "mspb", "survey": "experience_star", "readmission": "readmission_rate",
              "infection": "hai_sir_avg"}
    for f in H.MEASURE_FEEDS:
        a = f.name
        joins.append(
            f"""LEFT JOIN (SELECT facility_id, count(*) AS lines, count(*) FILTER (WHERE coalesce({_measure_where(f)}, false)) AS kept
  FROM (SELECT {fid()} AS facility_id, * EXCLUDE (facility_id) FROM {f.table}) WHERE facility_id IS NOT NULL
  GROUP BY facility_id) {a} USING (facility_id)"""
        )
        parts.append(
            f"""CASE WHEN j.{values[a]} IS NOT NULL THEN 'present' WHEN coalesce({a}.kept, 0) > 0 THEN 'unusable_scores'
  WHEN coalesce({a}.lines, 0) > 0 THEN 'other_measures_only' ELSE 'absent' END AS {a}_status"""
        )
    status_cols = ", ".join(parts)
    return _with(
        _loads() + f""",
c AS (SELECT j.facility_id, j.state, {status_cols} FROM joined j {" ".join(joins)})""",
        "SELECT *, CAST((spending_status <> 'present')::INT + (survey_status <> 'present')::INT "
        "+ (readmission_status <> 'present')::INT + (infection_status <> 'present')::INT AS BIGINT) AS missing FROM c",
    )


MEASURE_COMPLETENESS_SQL = _completeness()

# ------------------------------------------------------------------------------ streaming

STREAMING_SPENDING_MEANS_SQL = SPENDING_LOAD_SQL
STREAMING_EXPERIENCE_FIRST_SQL = EXPERIENCE_LOAD_SQL
STREAMING_MASTER_REFRESH_SQL = _with(
    _master(),
    "SELECT facility_id, mspb, experience_star, readmission_rate, hai_sir_avg, region, exp_n, read_n, hai_n, "
    "quality, quality_components, value_score, focus_flag FROM master",
)
STREAMING_FEED_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, {H.FEED_BY_TABLE[t].measure_col if t in H.FEED_BY_TABLE else "CAST(NULL AS VARCHAR)"} AS measure_id,
  CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE {fid()} IS NULL) AS BIGINT) AS null_ids
FROM {t} GROUP BY 2"""
    for t in H.TABLES
)
FEED_STREAM_INGEST_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{f.table}' AS feed, CAST(row_no AS BIGINT) AS row_no, {fid()} AS facility_id,
  {trim(read(f.measure_col))} AS measure_id, {num(f.score_col)} AS value,
  {clean('start_date')} AS start_date, {clean('end_date')} AS end_date FROM {f.table}) WHERE facility_id IS NOT NULL"""
    for f in H.MEASURE_FEEDS
)

# Statements by query name.
BY_QUERY = {
    "clean_ids": CLEAN_IDS_SQL,
    "clean_numbers": CLEAN_NUMBERS_SQL,
    "key_repair": KEY_REPAIR_SQL,
    "roster_load": ROSTER_LOAD_SQL,
    "spending_load": SPENDING_LOAD_SQL,
    "experience_load": EXPERIENCE_LOAD_SQL,
    "readmission_load": READMISSION_LOAD_SQL,
    "infection_load": INFECTION_LOAD_SQL,
    "infection_pivot": INFECTION_PIVOT_SQL,
    "measure_periods": MEASURE_PERIODS_SQL,
    "joined_measures": JOINED_MEASURES_SQL,
    "census_region": CENSUS_REGION_SQL,
    "scaled_components": SCALED_COMPONENTS_SQL,
    "value_scores": VALUE_SCORES_SQL,
    "value_cutoff": VALUE_CUTOFF_SQL,
    "focus_flags": FOCUS_FLAGS_SQL,
    "master_build": MASTER_BUILD_SQL,
    "repaired_scorecard": REPAIRED_SCORECARD_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "state_benchmarks": STATE_BENCHMARKS_SQL,
    "region_benchmarks": REGION_BENCHMARKS_SQL,
    "type_benchmarks": TYPE_BENCHMARKS_SQL,
    "ownership_benchmarks": OWNERSHIP_BENCHMARKS_SQL,
    "focus_list": FOCUS_LIST_SQL,
    "focus_detail": FOCUS_DETAIL_SQL,
    "focus_breakdown": FOCUS_BREAKDOWN_SQL,
    "state_focus_counts": STATE_FOCUS_COUNTS_SQL,
    "component_coverage": COMPONENT_COVERAGE_SQL,
    "best_value_states": BEST_VALUE_STATES_SQL,
    "feed_profile": FEED_PROFILE_SQL,
    "bad_row_quarantine": BAD_ROW_QUARANTINE_SQL,
    "repeated_feed_rows": REPEATED_FEED_ROWS_SQL,
    "roster_duplicates": ROSTER_DUPLICATES_SQL,
    "near_miss_measures": NEAR_MISS_MEASURES_SQL,
    "orphan_feed_ids": ORPHAN_FEED_IDS_SQL,
    "join_audit": JOIN_AUDIT_SQL,
    "measure_completeness": MEASURE_COMPLETENESS_SQL,
    "stale_period_rows": STALE_PERIOD_ROWS_SQL,
    "serving_table": SERVING_TABLE_SQL,
    "baseline_kpis": BASELINE_KPIS_SQL,
    "filtered_kpis": FILTERED_KPIS_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
    "scatter_series": SCATTER_SERIES_SQL,
    "name_search": NAME_SEARCH_SQL,
    "cross_filter": CROSS_FILTER_SQL,
    "top_states": TOP_STATES_SQL,
    "top_states_by_ownership": TOP_STATES_BY_OWNERSHIP_SQL,
    "table_page": TABLE_PAGE_SQL,
    "facet_values": FACET_VALUES_SQL,
    "facet_kpi_cube": FACET_KPI_CUBE_SQL,
    "master_csv_roundtrip": MASTER_BUILD_SQL,
    "scorecard_build": MASTER_BUILD_SQL,
    "dashboard_data_build": SERVING_TABLE_SQL,
    "streaming_spending_means": STREAMING_SPENDING_MEANS_SQL,
    "streaming_experience_first": STREAMING_EXPERIENCE_FIRST_SQL,
    "streaming_master_refresh": STREAMING_MASTER_REFRESH_SQL,
    "streaming_feed_counts": STREAMING_FEED_COUNTS_SQL,
    "feed_stream_ingest": FEED_STREAM_INGEST_SQL,
}
