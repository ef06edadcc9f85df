"""Column expressions shared by the operators; all run inside the JVM."""

from leadlens.functions.columns import (
    capped,
    epoch_seconds_ntz,
    fixed_two_places,
    nz,
    ratio,
    round_half_away,
    utc_text_from_epoch,
)

__all__ = [
    "capped",
    "epoch_seconds_ntz",
    "fixed_two_places",
    "nz",
    "ratio",
    "round_half_away",
    "utc_text_from_epoch",
]
