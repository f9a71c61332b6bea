"""Business constants shared by the jobs."""

from datetime import date

# A video is listed, refreshed and included in the ranking for this many days after publication.
WINDOW_DAYS = 7

# Videos strictly shorter than this duration are classified as shorts.
SHORT_SECONDS = 60

# Broadcast states reported by the API. Uploads and finished broadcasts are "none".
VIDEO_TYPES = ("none", "live", "upcoming")

# Maximum number of attempts per video API request, including the first.
MAX_ATTEMPTS = 3

# Audit column value for rows written by the jobs.
WRITER = "daily_etl"

# Run date used when the caller does not specify one. Jobs never derive the run date from the
# system clock, so reruns are reproducible.
DEFAULT_RUN_DAY = date(2025, 3, 1)

# A date earlier than any run, used as the lower bound when the caller does not limit the lookback.
EPOCH = date(1970, 1, 1)
