"""Business constants of the retail warehouse.

Every rule that names a value (sentinel ids, blocked country codes, tier
thresholds, display labels) reads it from here, so a deployment can change a
rule in one place. The defaults are the values the cleaning and reporting
rules are specified with.
"""

from __future__ import annotations

import datetime as _dt

# Run clock used when a job is not given one: the cleaning rules compare sale
# dates and times against it, and the audit columns carry it.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Channel labels.
WEB = "WEB"
POS = "POS"
CHANNELS = (WEB, POS)

# Customer ids that stand for "no known customer" in each channel.
GUEST_CUSTOMER = "CUST-GUEST"
WALK_IN_CUSTOMER = "WALK-IN"
SENTINEL_CUSTOMERS = (GUEST_CUSTOMER, WALK_IN_CUSTOMER)

# Display names of the two sentinel customers in the customer dimension.
GUEST_DISPLAY_NAME = "Guest Web Shopper"
WALK_IN_DISPLAY_NAME = "Anonymous Walk-in"

# Raw country value that marks a rejected row, per channel (exact text).
WEB_BLOCKED_COUNTRY = "UNKNOWN"
POS_BLOCKED_COUNTRY = "XX"

# Constant attributes of a store sale in the shared sales shape.
POS_CUSTOMER_NAME = "In-Store Customer"
POS_ORDER_STATUS = "Completed"
POS_PLATFORM = "Physical POS"

# Till tender that is renamed in the shared sales shape; others pass unchanged.
POS_TENDER_RENAMES = {"Card": "Credit Card"}

# Customer tiers, decided by distinct order count (first match wins).
TIER_ANONYMOUS = "Anonymous"
TIER_VIP = "VIP / High Frequency"
TIER_REPEAT = "Repeat Customer"
TIER_ONE_TIME = "One-Time Customer"
CUSTOMER_TIERS = (TIER_ANONYMOUS, TIER_VIP, TIER_REPEAT, TIER_ONE_TIME)
VIP_MIN_ORDERS = 5
REPEAT_MIN_ORDERS = 2

# Country codes the shops and stores trade in; anything else in a raw feed is
# reported by the country check.
ACCEPTED_COUNTRIES = ("US", "UK", "DE", "FR", "CA", "AU", "IN", "NL", "ES", "JP")

# Dashboard filter value meaning "no filter".
ALL = "All"

# Largest number of rows a side may have before a join stops broadcasting it.
BROADCAST_MAX_ROWS = 2_000_000
