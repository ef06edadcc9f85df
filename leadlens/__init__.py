"""Visitor propensity scoring and offline-conversion activation on Spark.

The package turns nested web-analytics sessions into per-visitor funnel
features, scores non-buyers with capped weighted models, ranks them into exact
deciles and activation tiers in parallel, validates the ranking against later
purchases, and builds de-duplicated offline-conversion feeds.

Layout:

* ``sources``   - readers with declared schemas, and the CSV / table / delivery sinks
* ``functions`` - column expressions shared by the operators (rounding, formats)
* ``operators`` - ``DataFrame -> DataFrame`` building blocks
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

from leadlens.config import (
    CART_CHECKOUT,
    EXPORT,
    FULL,
    ActivationConfig,
    DateRange,
    ScoringModel,
    Term,
    Tier,
    TIERS,
)

__all__ = [
    "ActivationConfig",
    "CART_CHECKOUT",
    "DateRange",
    "EXPORT",
    "FULL",
    "ScoringModel",
    "Term",
    "Tier",
    "TIERS",
]
