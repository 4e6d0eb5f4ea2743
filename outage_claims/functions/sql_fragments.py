"""The column rules written as DuckDB SQL, for reference queries in tests.

Each function returns a SQL expression over a column expression.  The
reference queries built from them state, in plain SQL, what the Spark jobs
must return; the test suite runs both and compares.
"""

from __future__ import annotations

from outage_claims.functions.times import CENTURY_PIVOT, MONTH_NUMBERS

_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_NUMBERS) + "]"
_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2} [0-9]{2}\.[0-9]{2}\.[0-9]{2}"


def _assemble(c: str, shape: str, frac: bool) -> str:
    yy = f"CAST(substr({c}, 8, 2) AS INTEGER)"
    month = f"list_position({_MONTHS}, upper(substr({c}, 4, 3)))"
    secs = f"substr({c}, 17, 2) || '.' || substr({c}, 20, 6)" if frac else f"substr({c}, 17, 2)"
    fmt = "%Y-%m-%d %H:%M:%S.%f" if frac else "%Y-%m-%d %H:%M:%S"
    return (
        f"(CASE WHEN regexp_matches({c}, '{shape}') AND {month} IS NOT NULL "
        f"AND substr({c}, 17, 2) < '60' THEN try_strptime("
        f"printf('%04d-%02d-%s %s:%s:%s', CASE WHEN {yy} >= {CENTURY_PIVOT} THEN 1900 ELSE 2000 END + {yy}, "
        f"{month}, substr({c}, 1, 2), substr({c}, 11, 2), substr({c}, 14, 2), {secs}), '{fmt}') END)"
    )


def event_time(c: str) -> str:
    return _assemble(c, _SHAPE, frac=False)


def event_time_frac(c: str) -> str:
    return _assemble(c, _SHAPE + r"\.[0-9]{6}$", frac=True)


def display(ts: str) -> str:
    return f"strftime({ts}, '%d-%m-%y %H:%M:%S')"


def iso_minute(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%dT%H:%M')"


def resolved_ts(prefix: str = "") -> str:
    return event_time(f"coalesce({prefix}last_restored, {prefix}last_resolved, {prefix}closed)")


def effective_resolved(prefix: str = "") -> str:
    u = f"{prefix}u_resolved_time"
    return f"(CASE WHEN {u} IS NOT NULL AND {u} <> '' THEN {u} ELSE {display(resolved_ts(prefix))} END)"


def effective_currency(prefix: str = "") -> str:
    return f"coalesce(nullif({prefix}u_currency, ''), {prefix}currency)"


def network(prefix: str = "") -> str:
    return f"(coalesce({prefix}region, '') || ' : ' || coalesce({prefix}on_off_net, ''))"


def real_record(prefix: str = "") -> str:
    return f"({prefix}incident_id IS NOT NULL AND {prefix}incident_id NOT IN ('New Record', 'New Record_Done'))"


def money_text(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(18,2)) AS VARCHAR)"


def charge(prefix: str = "") -> str:
    return f"(coalesce({money_text(prefix + 'u_mrc')}, '') || ' ' || coalesce({effective_currency(prefix)}, ''))"


def penalty(prefix: str = "") -> str:
    code = effective_currency(prefix)
    amount = f"trim({prefix}u_sla_amnt, ' ')"
    stripped = f"(CASE WHEN {code} IS NULL OR {code} = '' THEN {amount} ELSE replace({amount}, {code}, '') END)"
    return f"(coalesce(nullif({stripped}, ''), '0') || ' ' || coalesce({prefix}currency, ''))"


def order_prefix(c: str) -> str:
    return f"(CASE WHEN strpos({c}, '/') > 1 THEN substr({c}, 1, strpos({c}, '/') - 1) END)"


# parse_id_list as SQL over a table of requests named ``src``.
ID_ITEMS = """
SELECT request_id, kind, CAST(pos AS INTEGER) AS pos, item FROM (
  SELECT request_id, 'sr' AS kind,
         unnest(string_split(replace(sr_text, ' ', ''), ',')) AS item,
         generate_subscripts(string_split(replace(sr_text, ' ', ''), ','), 1) AS pos
  FROM {src}
  UNION ALL
  SELECT request_id, 'inc' AS kind,
         unnest(string_split(inc_text, ',')) AS item,
         generate_subscripts(string_split(inc_text, ','), 1) AS pos
  FROM {src}
) WHERE item <> ''
"""

# Catalogue rows that can match, with their upper-case form.
PRODUCTS = "SELECT product, upper(product) AS pu FROM product_catalogue WHERE product IS NOT NULL AND product <> ''"


def winner_order(row_columns: list[str], keys: list[str]) -> str:
    """ORDER BY of the longest-product rule with the full tie-break used by the jobs."""
    rest = [c for c in row_columns if c not in keys]
    return ", ".join(
        ["(product IS NOT NULL)", "coalesce(length(product), 0) DESC", "product ASC NULLS FIRST"]
        + [f"{c} ASC NULLS FIRST" for c in rest]
    )
