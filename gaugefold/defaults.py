"""Default time settings for the ``(spark, data_dir)`` functions.

Jobs never read the system clock, so runs are reproducible. A scheduler passes its own run time.
"""

from datetime import datetime

# As-of timestamp assumed for a directory of input tables, in UTC.
AS_OF = datetime(2025, 1, 2, 10, 20)

# Lookback window for coverage reports and catch-up runs, in whole days before the run time.
LOOKBACK_DAYS = 14
