"""Text rules for labels and money texts shown on searches and statements.

Stored text is used as it is: no trimming or case folding unless a rule says
so.  A missing part of a composed label counts as empty text, so composed
labels are never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# incident_id values that mark request placeholders rather than real records.
PLACEHOLDER_INCIDENTS = ("New Record", "New Record_Done")
PENDING_INCIDENT = "New Record"
DONE_INCIDENT = "New Record_Done"

NO_PRODUCT = "NA"
APPROVED = "Approved"


def blank_to_null(c: Column) -> Column:
    """Null for an empty text, the text otherwise."""
    return F.nullif(c, F.lit(""))


def or_empty(c: Column) -> Column:
    """Empty text for null, the text otherwise."""
    return F.coalesce(c, F.lit(""))


def is_placeholder(incident_id: Column = None) -> Column:
    """True for request placeholder rows and rows without an incident."""
    inc = F.col("incident_id") if incident_id is None else incident_id
    return inc.isNull() | inc.isin(*PLACEHOLDER_INCIDENTS)


def is_real_record(incident_id: Column = None) -> Column:
    """True for rows that are real compensation records (null-safe negation)."""
    inc = F.col("incident_id") if incident_id is None else incident_id
    return inc.isNotNull() & ~inc.isin(*PLACEHOLDER_INCIDENTS)


def network_label(region: Column = None, on_off_net: Column = None) -> Column:
    """``region : on_off_net`` with missing parts as empty text."""
    region = F.col("region") if region is None else region
    on_off_net = F.col("on_off_net") if on_off_net is None else on_off_net
    return F.concat(or_empty(region), F.lit(" : "), or_empty(on_off_net))


def order_prefix(order_number: Column = None) -> Column:
    """Text before the first ``/``; null when there is none or it is empty."""
    order_number = F.col("order_number") if order_number is None else order_number
    slash = F.instr(order_number, "/")
    return F.when(slash > 1, F.substring(order_number, F.lit(1), slash - 1))


def effective_currency(currency: Column = None, u_currency: Column = None) -> Column:
    """Corrected currency when set and not empty, else the base currency."""
    currency = F.col("currency") if currency is None else currency
    u_currency = F.col("u_currency") if u_currency is None else u_currency
    return F.coalesce(blank_to_null(u_currency), currency)


def delay_or_zero(minutes: Column) -> Column:
    """Customer delay minutes with a missing value as 0."""
    return F.coalesce(minutes, F.lit(0))


def money_text(amount: Column) -> Column:
    """Decimal(18,2) as plain text with two decimals, e.g. ``1234.50``."""
    return amount.cast("decimal(18,2)").cast("string")


def charge_text(u_mrc: Column = None, currency: Column = None, u_currency: Column = None) -> Column:
    """Corrected monthly charge, one space, effective currency; never null."""
    u_mrc = F.col("u_mrc") if u_mrc is None else u_mrc
    return F.concat(or_empty(money_text(u_mrc)), F.lit(" "), or_empty(effective_currency(currency, u_currency)))


def penalty_amount(u_sla_amnt: Column = None, currency: Column = None, u_currency: Column = None) -> Column:
    """The corrected penalty amount without its currency code; ``0`` for a missing or empty one."""
    u_sla_amnt = F.col("u_sla_amnt") if u_sla_amnt is None else u_sla_amnt
    code = effective_currency(currency, u_currency)
    amount = F.trim(u_sla_amnt)
    stripped = F.when(code.isNull() | (code == ""), amount).otherwise(F.replace(amount, code, F.lit("")))
    return F.coalesce(blank_to_null(stripped), F.lit("0"))


def penalty_text(u_sla_amnt: Column = None, currency: Column = None, u_currency: Column = None) -> Column:
    """Corrected penalty amount for claim statements.

    The amount is trimmed of spaces, every occurrence of the effective currency
    code is removed (exact case), an empty result becomes ``0``, and one space
    plus the *base* currency is appended.  Nothing is trimmed afterwards, so
    ``'120.00 EUR'`` in EUR gives ``'120.00  EUR'``.  The charge uses the
    effective currency while the penalty names the base one; both are kept as
    the statement has always shown them.
    """
    currency = F.col("currency") if currency is None else currency
    return F.concat(penalty_amount(u_sla_amnt, currency, u_currency), F.lit(" "), or_empty(currency))
