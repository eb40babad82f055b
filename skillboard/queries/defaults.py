"""Default reporting dates for the built-in queries."""

from datetime import date

from skillboard.rules import RankingRun

# The run after the last day of the curated input.
CURRENT_RUN = RankingRun(date(2025, 3, 19))
CURRENT_MONTH = CURRENT_RUN.month
# The run that closed the previous month.
MONTH_START_RUN = RankingRun(date(2025, 3, 1))
# A run on the 31st, where subtracting one month overflows back into the same month.
YEAR_END_RUN = RankingRun(date(2024, 12, 31))
# The last two runs whose pages have landed.
PREVIOUS_PAGES_RUN = RankingRun(date(2025, 3, 27))
LATEST_PAGES_RUN = RankingRun(date(2025, 3, 28))
# The run after the last day of the raw input, and the raw batch date that was fetched twice.
LATEST_RAW_RUN = RankingRun(date(2025, 3, 26))
RERUN_DATE = 20250319
