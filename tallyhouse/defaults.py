"""Default parameters for the named queries.

They describe the 2025 year-end close. Dates are fixed rather than read from the system clock so
that query results are reproducible.
"""

from datetime import date, datetime

from tallyhouse.labels import COMPLETED, SHIPPED

AS_OF = date(2025, 12, 31)
SEED = 42
# The close is reported a week into the new year, using the data received by then.
KNOWN_AT = datetime(2026, 1, 8)

# The standard report covers the previous year's fulfilled orders.
REPORT_START = date(2024, 1, 1)
REPORT_END = date(2024, 12, 31)
REPORT_STATUSES = (COMPLETED, SHIPPED)

# Models are trained on data up to a cutoff and evaluated on data after it.
FOUR_WEEK_CUTOFF = date(2025, 12, 3)
QUARTER_CUTOFF = date(2025, 9, 30)
HALF_YEAR_CUTOFF = date(2025, 6, 30)

QUARTER_ENDS = (
    date(2024, 12, 31),
    date(2025, 3, 31),
    date(2025, 6, 30),
    date(2025, 9, 30),
    date(2025, 12, 31),
)
