"""Default dates and sizes for job parameters."""

from datetime import UTC, datetime

# Snapshot time of the member table, and end time of the traffic that follows it.
SNAPSHOT_AT = datetime(2026, 6, 1, tzinfo=UTC)
TRAFFIC_ENDS_AT = datetime(2026, 7, 1, tzinfo=UTC)
SNAPSHOT_DAY = SNAPSHOT_AT.date()
TRAFFIC_ENDS_ON = TRAFFIC_ENDS_AT.date()

# Holdout test sets, excluded from training: members registered from this date on, and every nth chat.
TEST_MEMBERS_FROM = datetime(2026, 2, 1, tzinfo=UTC)
TEST_CHATS_EVERY = 5

# How long an applicant may take to answer before their chat counts as idle.
IDLE_MINUTES = 10.0

# Number of batches to split an archived table into. A job can resume at any batch boundary.
REQUEST_BATCHES = 3
BACKFILL_BATCHES = 2
