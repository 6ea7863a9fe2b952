"""Default values for business rules. Operators accept the ones they use as parameters."""

from dataclasses import dataclass
from types import MappingProxyType

# A settlement is late if it occurs more than this many days after booking.
SETTLEMENT_THRESHOLD_DAYS = 5

# Lookback windows for, in order: new rows in the daily checks, the volume trend, investigations
# and their outlier baselines, and dashboards.
RECENT_DAYS = 1
TREND_DAYS = 14
LOOKBACK_MONTHS = 3
DASHBOARD_YEARS = 2

# An amount is an outlier if it is more than this many standard deviations from the mean.
Z_THRESHOLD = 3.0

# Valid transaction statuses.
KNOWN_STATUSES = ("SETTLED", "PENDING", "ERROR", "CANCELLED")

# Composite key that identifies a booking.
BOOKING_KEY = ("transaction_id", "partner_id", "transaction_date")

# Required transaction fields, mapped to their count columns in the null check output.
CRITICAL_FIELDS = MappingProxyType(
    {
        "partner_id": "null_partner_id",
        "transaction_date": "null_txn_date",
        "incentive_amount": "null_amount",
        "program_code": "null_program_code",
        "status": "null_status",
    }
)

# Upstream feeds with financial data. The incentive feed populates the lake's transactions.
INCENTIVE_FEED = "INCENTIVES"
FINANCIAL_FEEDS = (INCENTIVE_FEED, "SETTLEMENTS")

# Settlement tiers from best to worst, and the inclusive upper bound in days for all but the last.
SETTLEMENT_TIERS = ("On-Time", "Slight Delay", "Delayed", "Critical Delay")
SETTLEMENT_TIER_DAYS = (3, 7, 14)

# Maximum resolution time in hours for a support case, by priority.
SLA_LIMIT_HOURS = MappingProxyType({"P1": 4, "P2": 24, "P3": 72})


@dataclass(frozen=True)
class DailyJobConfig:
    """Configuration for the daily jobs.

    `null_safe` enables null-safe comparisons in reconciliation, and `fill_gaps` includes days with no rows in the
    volume trend.
    """

    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS
    z_threshold: float = Z_THRESHOLD
    null_safe: bool = False
    fill_gaps: bool = False


DEFAULT_DAILY_CONFIG = DailyJobConfig()

# Proposed configuration, which `rule_change_impact` evaluates by default.
PROPOSED_DAILY_CONFIG = DailyJobConfig(
    threshold_days=7, z_threshold=2.5, null_safe=True, fill_gaps=True
)
