"""Report parameters.

A :class:`Policy` fixes every input a compliance report depends on besides the
tables: the instant the fleet is judged at, the device scope, which
deployments are left out of compliance counts and which patch cycle counts as
current. Operators never read the clock, so one policy always gives one
answer.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

# Collection that holds every managed device.
ALL_SYSTEMS = "SMS00001"

# Products whose updates ship far more often than monthly patches; by default
# deployments containing them are kept out of compliance counts.
ANTIMALWARE_PRODUCTS = ("Microsoft Defender Antivirus", "System Center Endpoint Protection")

# Placeholder offered by the product picker when nothing is excluded.
NOTHING_EXCLUDED = "..nothing excluded"

# Deployment exclusion reasons.
REASON_PRODUCT = 1  # contains an update of an excluded product
REASON_FUTURE_START = 2  # starts after the evaluation instant
REASON_FUTURE_DEADLINE = 4  # deadline after the evaluation instant
REASON_NO_DEADLINE = 8  # available only, no deadline
REASON_DISABLED = 16  # disabled or enable state unknown

# Update status codes.
STATUS_MISSING = 2
STATUS_INSTALLED = 3

# Deployment types that deliver software updates: single update, update group.
UPDATE_DEPLOYMENT_TYPES = (1, 5)

# Item types counted as updates: update, bundle.
COUNTED_ITEM_TYPES = (1, 8)

# Classifications that make a missing update security relevant.
SECURITY_CLASSIFICATIONS = ("Security Updates", "Critical Updates")

# Title stems of monthly cumulative rollups, after the "yyyy-MM " prefix.
ROLLUP_STEMS = (
    "cumulative update for windows",
    "security monthly quality rollup",
    "cumulative update for microsoft server operating system",
)


@dataclass(frozen=True)
class Policy:
    """Parameters of one evaluation of the fleet.

    ``as_of`` is the instant ages and future-dated deployments are judged
    against; ``collection_ids`` of None selects the members of every
    collection; ``month_index`` moves only the patch cycle back (1 is the
    previous cycle), not the ages.
    """

    as_of: datetime
    collection_ids: tuple[str, ...] | None = (ALL_SYSTEMS,)
    exclude_products: tuple[str, ...] = ANTIMALWARE_PRODUCTS
    exclude_reasons: frozenset[int] = field(
        default_factory=lambda: frozenset({REASON_NO_DEADLINE, REASON_DISABLED})
    )
    month_index: int = 0

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)
