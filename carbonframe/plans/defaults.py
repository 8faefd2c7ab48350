"""Default query arguments. Each can be overridden per call or on the command line."""

from datetime import datetime, timezone

# Audit timestamp for previews and merges. It is fixed so that reruns are deterministic.
RELEASE_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)
EARLIER_RELEASE_TIME = datetime(2024, 7, 1, tzinfo=timezone.utc)

PLACE_ID = "XA"
CHOSEN_COUNTRIES = ("XA", "XB")
GWP_SET = "panel:gwp-b"
RETRACTED_SOURCE = "torkel:ledger"

FIRST_INVENTORY_YEAR = 1990
LAST_INVENTORY_YEAR = 2023
TARGET_HORIZON_YEAR = 2050
# Models are trained on data up to and including this year and evaluated on later years.
LAST_TRAINING_YEAR = 2020
