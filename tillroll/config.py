"""Business rules and default parameters shared by every operator.

Everything here is a plain value so that jobs can override it; no operator
hard-codes a code list, a label or a date on its own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Stock codes that carry postage, fees, charity and test lines rather than goods.
NON_MERCHANDISE_CODES = (
    "POST", "DOT", "C2", "D", "S", "BANK CHARGES", "ADJUST", "ADJUST2",
    "AMAZONFEE", "CRUK", "TEST001", "TEST002",
)
# Stock code of bad-debt write-offs.
BAD_DEBT_CODE = "B"
# Administrative codes profiled as a group: the non-merchandise list, then the
# two manual codes and the bad-debt code.
ADMIN_CODES = NON_MERCHANDISE_CODES + ("M", "m", "B")
# A regular product code: five digits and an optional letter.
PRODUCT_CODE_PATTERN = r"^[0-9]{5}[A-Za-z]?$"
# Invoice prefix of cancellations.
CANCELLATION_PREFIX = "C"
# Manual-adjustment code checked by the negative-value audit (upper case only).
MANUAL_CODE = "M"

# The eight transaction types, in rule order.
SALE = "sale"
CANCELLATION = "cancellation"
FREE_ITEM = "free_item"
TRANSACTION_TYPES = (
    "bad_debt_adjustment", "non_merchandise", CANCELLATION, "stock_correction",
    FREE_ITEM, SALE, "stock_inbound_no_customer", "unclassified",
)
# Types whose value is excluded from revenue but kept for reconciliation.
EXCLUDED_TYPES = ("bad_debt_adjustment", "stock_correction", "stock_inbound_no_customer")
# Types that make a customer a customer.
CUSTOMER_TYPES = (SALE, CANCELLATION, FREE_ITEM)

# Segment labels in their reporting order.
SEGMENTS = (
    "Champions", "Loyal Customers", "Potential Loyalists", "New Customers",
    "At Risk", "About To Sleep", "Hibernating", "Need Attention",
)
AT_RISK_SEGMENTS = ("At Risk", "About To Sleep", "Hibernating", "Need Attention")
EXCLUSION_REASON = "no_sale_orders_cancellation_only"
# Upper bounds of frequency scores 1 to 4; more orders score 5.
FREQUENCY_EDGES = (1, 2, 4, 9)

OTHER_COUNTRIES = "Other (small sample, <30 customers)"


@dataclass(frozen=True)
class ClvParams:
    """Parameters of the BG/NBD purchase model and the Gamma-Gamma spend model."""

    r: float = 0.7326
    alpha: float = 92.1890
    a: float = 0.3111
    b: float = 4.4387
    p: float = 2.6731
    q: float = 3.7755
    v: float = 400.2779


@dataclass(frozen=True)
class Calendar:
    """Dates that the cohort, lifetime-value and migration work depends on."""

    calibration_end: dt.datetime = dt.datetime(2011, 6, 30)
    observation_end: dt.datetime = dt.datetime(2011, 12, 9)
    first_cohort: dt.date = dt.date(2009, 12, 1)
    horizon_days: int = 162
    migration_cutoff: dt.datetime = dt.datetime(2011, 6, 30)
    quarter_cutoffs: tuple = field(default_factory=lambda: tuple(
        dt.datetime(*d) for d in (
            (2010, 3, 31), (2010, 6, 30), (2010, 9, 30), (2010, 12, 31),
            (2011, 3, 31), (2011, 6, 30), (2011, 9, 30),
        )))
    curve_cohorts: tuple = field(default_factory=lambda: tuple(
        dt.date(*d) for d in ((2009, 12, 1), (2010, 6, 1), (2011, 1, 1), (2011, 6, 1))))


def calendar_of(first: dt.datetime, last: dt.datetime, horizon_days: int = 162) -> Calendar:
    """The calendar of lines dated from ``first`` to ``last``.

    The month of ``first`` is the left-censored cohort. Observation ends at the
    start of the last day, and calibration ``horizon_days`` before that. Quarters
    end within the lines' time, and curves show the first cohort and three later
    ones, spread evenly.
    """
    end = dt.datetime(last.year, last.month, last.day)
    cutoff = end - dt.timedelta(days=horizon_days)
    month = lambda n: dt.date(first.year + (first.month - 1 + n) // 12, (first.month - 1 + n) % 12 + 1, 1)
    months = (last.year - first.year) * 12 + last.month - first.month
    quarters = tuple(dt.datetime.combine(month(n) - dt.timedelta(days=1), dt.time())
                     for n in range(1, months + 1) if month(n).month in (1, 4, 7, 10))
    return Calendar(cutoff, end, month(0), horizon_days, cutoff, quarters,
                    tuple(sorted({month(months * i // 4) for i in range(4)})))


DEFAULT_CALENDAR = Calendar()
PUBLISHED_CLV = ClvParams()
