"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL restates what a job returns in plain set-based SQL over the
stored tables (registered as views under their names), and the tests compare
each job with it. These fragments spell out the shared definitions once.
"""

from riskweave.sources.schemas import OPERATIONS, TRANSACTIONS

OP_COLUMNS = OPERATIONS.names
TXN_COLUMNS = TRANSACTIONS.names

# hour / minute / hour_period / minute_index of a view with UID, day, time.
TRIMMED = r"regexp_replace(time, '^\s+|\s+$', '', 'g')"
_PART = "TRY_CAST(split_part(" + TRIMMED + ", ':', {i}) AS INTEGER)"
_VALID = ("(regexp_full_match(" + TRIMMED + ", '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') "
          "AND " + _PART.format(i=1) + " <= 23 AND " + _PART.format(i=2) + " <= 59 AND "
          + _PART.format(i=3) + " <= 59)")
HOUR = "CASE WHEN " + _VALID + " THEN " + _PART.format(i=1) + " END"
MINUTE = "CASE WHEN " + _VALID + " THEN " + _PART.format(i=2) + " END"


def timed(view: str, cols: str = "*") -> str:
    """SELECT cols plus hour, minute from a view."""
    return f"(SELECT {cols}, {HOUR} AS hour, {MINUTE} AS minute FROM {view})"


def day_part(hour: str) -> str:
    return (f"CASE WHEN {hour} BETWEEN 0 AND 6 THEN 1 WHEN {hour} BETWEEN 7 AND 12 THEN 2 "
            f"WHEN {hour} BETWEEN 13 AND 18 THEN 3 WHEN {hour} BETWEEN 19 AND 23 THEN 4 END")


def unified(cols: list[str] | None = None, op: str = "op_train", txn: str = "txn_train") -> str:
    """Both logs' events (non-null UID and day) with time fields and extra columns."""
    cols = cols or []
    op_txn_cols = {"op": set(OP_COLUMNS), "txn": set(TXN_COLUMNS)}

    def pick(kind: str) -> str:
        return "".join(f", {c}" if c in op_txn_cols[kind] else f", NULL AS {c}" for c in cols)

    extra = "".join(f", {c}" for c in cols)
    return f"""
    (SELECT UID, type, day, time, hour, minute{extra},
            {day_part('hour')} AS hour_period,
            (day - 1) * 4 + {day_part('hour')} AS hour_period_as,
            day * 1440 + hour * 60 + minute AS minute_index
     FROM (SELECT *, {HOUR} AS hour, {MINUTE} AS minute FROM (
             SELECT UID, 0 AS type, day, time{pick('op')} FROM {op}
             UNION ALL SELECT UID, 1 AS type, day, time{pick('txn')} FROM {txn})
           WHERE UID IS NOT NULL AND day IS NOT NULL))
"""


def minute_sessions(source: str) -> str:
    """Per (UID, minute_index) of a unified source: session number with gap 10."""
    return f"""
    (SELECT UID, minute_index, op_n, txn_n,
            CAST(sum(brk) OVER (PARTITION BY UID ORDER BY minute_index
                                ROWS UNBOUNDED PRECEDING) AS INTEGER) AS period
     FROM (SELECT UID, minute_index, op_n, txn_n,
                  CASE WHEN minute_index - lag(minute_index) OVER (PARTITION BY UID ORDER BY minute_index) <= 10
                       THEN 0 ELSE 1 END AS brk
           FROM (SELECT UID, minute_index, count(*) FILTER (WHERE type = 0) AS op_n,
                        count(*) FILTER (WHERE type = 1) AS txn_n
                 FROM {source} WHERE minute_index IS NOT NULL GROUP BY UID, minute_index)))
"""


def sessionized(cols: list[str] | None = None) -> str:
    src = unified(cols)
    return f"""
    (SELECT u.*, m.period FROM {src} u
     LEFT JOIN {minute_sessions(unified())} m ON u.UID = m.UID AND u.minute_index = m.minute_index)
"""


UNIFIED = unified()
MINUTE_SESSIONS = minute_sessions(UNIFIED)
SESSIONIZED = sessionized()

SPINE = "(SELECT DISTINCT UID FROM tag_train WHERE UID IS NOT NULL)"


def spine_events(table: str) -> str:
    """Rows of a log that are events (non-null day) of labelled users."""
    return f"(SELECT * FROM {table} WHERE day IS NOT NULL AND UID IN (SELECT UID FROM tag_train))"


def unpivot(source: str, ids: list[str], cols: list[str], cast: str = "VARCHAR",
            name: str = "column", value: str = "value") -> str:
    """Long form of a source, nulls kept, values cast to one type."""
    sel = ", ".join(ids + [f"CAST({c} AS {cast}) AS {c}" for c in cols])
    return (f"(SELECT * FROM (SELECT {sel} FROM {source}) UNPIVOT INCLUDE NULLS "
            f"({value} FOR \"{name}\" IN ({', '.join(cols)})))")


def adjusted_skew(x: str) -> str:
    return (f"CASE WHEN count({x}) < 3 THEN NULL WHEN max({x}) = min({x}) THEN 0.0 "
            f"ELSE skewness({x}) END")


def brand(col: str) -> str:
    token = f"regexp_extract({col}, '^[^ _-]*', 0)"
    return (f"CASE WHEN {col} IS NULL THEN 'Nan' "
            f"WHEN starts_with({token}, 'IPHONE') THEN 'IPHONE' "
            f"WHEN starts_with({token}, 'OPPO') THEN 'OPPO' "
            f"WHEN starts_with({token}, 'VIVO') THEN 'VIVO' "
            f"WHEN starts_with({token}, 'GN') THEN 'GN' "
            f"WHEN starts_with({token}, 'MI') OR {token} = 'XIAOMI' THEN 'MI' "
            f"WHEN {token} = 'M' OR starts_with({token}, 'MX') "
            f"OR regexp_matches({token}, '^M[0-9]') THEN 'MEIZU' "
            f"ELSE {token} END")


def major(col: str) -> str:
    part = f"trim(split_part({col}, '.', 1))"
    return f"CASE WHEN regexp_full_match({part}, '[0-9]+') THEN TRY_CAST({part} AS INTEGER) END"
