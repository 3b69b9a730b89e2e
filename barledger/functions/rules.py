"""Data quality rules for bars, as SQL predicates that are true when a rule is violated.

An open or close outside the day's range is allowed, as is zero volume.
"""

NEGATIVE_VOLUME = "volume < 0"
HIGH_BELOW_LOW = "high < low"
BAD_PRICE = "least(open, high, low, close) <= 0"
