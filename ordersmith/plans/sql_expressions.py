"""DuckDB expressions mirroring the column helpers, for reference statements in tests.

They restate each reading rule independently in SQL, so a test can compare a Spark job
with a plain query over the same tables.
"""

from __future__ import annotations

# The white space stripped around emails, as a regular-expression class.
WHITE_SPACE_SQL_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NORMALIZED_EMAIL_SQL_EXPR = (
    f"regexp_replace(lower(email), '^{WHITE_SPACE_SQL_CLASS}+|{WHITE_SPACE_SQL_CLASS}+$', '', 'g')"
)



def strip_sql(expr: str) -> str:
    """DuckDB expression removing surrounding white space from ``expr``."""
    ws = WHITE_SPACE_SQL_CLASS
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def money_sql(expr: str) -> str:
    """DuckDB expression for the exact two-decimal reading of an amount text."""
    t = strip_sql(expr)
    pattern = r"^([+-]?)(\d+)(\.(\d+))?$"
    whole = f"ltrim(regexp_extract({t}, '{pattern}', 2), '0')"
    exact = (
        f"CAST(regexp_extract({t}, '{pattern}', 1) || CASE WHEN {whole} = '' THEN '0' ELSE {whole} END || '.' || "
        f"rpad(substr(regexp_extract({t}, '{pattern}', 4), 1, 3), 3, '0') AS DECIMAL(15,3))"
    )
    return (
        f"(CASE WHEN regexp_matches({t}, '{pattern}') AND length({whole}) <= 11 "
        f"AND abs(round({exact}, 2)) < 10000000000 THEN CAST(round({exact}, 2) AS DECIMAL(12,2)) END)"
    )


def whole_number_sql(expr: str) -> str:
    t = strip_sql(expr)
    return (
        rf"(CASE WHEN regexp_matches({t}, '^[+-]?\d+(\.0+)?$') "
        rf"THEN TRY_CAST(regexp_extract({t}, '^([+-]?\d+)', 1) AS INTEGER) END)"
    )


def _valid_date_sql(y: str, m: str, d: str) -> str:
    return (
        f"(CASE WHEN {m} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= day(last_day(make_date({y}, {m}, 1))) "
        f"THEN make_date({y}, {m}, {d}) END)"
    )


def signup_date_sql(expr: str) -> str:
    t = strip_sql(expr)
    iso = r"^(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$"
    ymd = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
    mdy = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    compact = r"^(\d{4})(\d{2})(\d{2})$"
    named = r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$"
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

    def part(p, i):
        return f"TRY_CAST(regexp_extract({t}, '{p}', {i}) AS INTEGER)"

    month_no = f"list_position({months}, lower(regexp_extract({t}, '{named}', 1)))"
    return (
        f"(CASE WHEN regexp_matches({t}, '{iso}') THEN {_valid_date_sql(part(iso, 1), part(iso, 2), part(iso, 3))} "
        f"WHEN regexp_matches({t}, '{ymd}') THEN {_valid_date_sql(part(ymd, 1), part(ymd, 2), part(ymd, 3))} "
        f"WHEN regexp_matches({t}, '{mdy}') THEN {_valid_date_sql(part(mdy, 3), part(mdy, 1), part(mdy, 2))} "
        f"WHEN regexp_matches({t}, '{compact}') THEN {_valid_date_sql(part(compact, 1), part(compact, 2), part(compact, 3))} "
        f"WHEN regexp_matches({t}, '{named}') AND {month_no} IS NOT NULL "
        f"THEN {_valid_date_sql(part(named, 3), month_no, part(named, 2))} END)"
    )


def order_ts_sql(expr: str) -> str:
    t = strip_sql(expr)
    p = r"^(\d{4})[-/](\d{2})[-/](\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?$"
    zone = r"([+-])(\d{2}):(\d{2})$"

    def part(i, pattern=p):
        return f"regexp_extract({t}, '{pattern}', {i})"

    def num(i, pattern=p):
        return f"TRY_CAST({part(i, pattern)} AS BIGINT)"

    has_offset = f"regexp_matches({part(9)}, '{zone}')"
    offset = (
        f"(CASE WHEN NOT {has_offset} THEN 0 ELSE (CASE WHEN {part(1, zone)} = '-' THEN -1 ELSE 1 END) "
        f"* ({num(2, zone)} * 60 + {num(3, zone)}) END)"
    )
    day = _valid_date_sql(num(1), num(2), num(3))
    micros = (
        f"(epoch_us(CAST({day} AS TIMESTAMP)) + (({num(4)} * 60 + {num(5)}) * 60 + {num(6)}) * 1000000 "
        f"+ TRY_CAST(rpad(substr({part(8)}, 1, 6), 6, '0') AS BIGINT) - {offset} * 60000000)"
    )
    same_separators = rf"(regexp_matches({t}, '^\d{{4}}-\d{{2}}-') OR regexp_matches({t}, '^\d{{4}}/\d{{2}}/'))"
    ok = (
        f"regexp_matches({t}, '{p}') AND {same_separators} AND {num(4)} <= 23 AND {num(5)} <= 59 "
        f"AND {num(6)} <= 59 AND (NOT {has_offset} OR ({num(2, zone)} <= 23 AND {num(3, zone)} <= 59))"
    )
    return f"(CASE WHEN {ok} AND {day} IS NOT NULL THEN timezone('UTC', make_timestamp({micros})) END)"


def country_code_sql(expr: str) -> str:
    t = strip_sql(expr)
    return f"(CASE WHEN {t} = '' OR upper({t}) = 'N/A' THEN NULL ELSE {t} END)"


def active_flag_sql(expr: str) -> str:
    return f"(CASE WHEN lower({strip_sql(expr)}) IN ('false', 'f', 'no', 'n', '0') THEN false ELSE true END)"


EMAIL_SQL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def valid_email_sql(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, '{EMAIL_SQL_PATTERN}'), false)"


