"""Default arguments for the built-in queries. Fixed timestamps keep results reproducible."""

from datetime import UTC, datetime

AS_OF = datetime(2025, 3, 10, 12, tzinfo=UTC)
CAPTURE_AS_OF = datetime(2025, 3, 12, tzinfo=UTC)
BACKFILL_CUTOFF = datetime(2025, 3, 10, 18, tzinfo=UTC)
CUTOVER_TIME = datetime(2025, 3, 10, 18, tzinfo=UTC)
COMPACTION_CUTOFF = datetime(2025, 3, 9, 12, tzinfo=UTC)
INDEX_BUILT_AT = datetime(2025, 3, 1, tzinfo=UTC)
FORECAST_TRAINING_END = datetime(2025, 3, 10, tzinfo=UTC)
PROTOCOL_TRAINING_END = datetime(2025, 3, 11, 12, tzinfo=UTC)

# The monitoring cluster's own addresses, whose traffic would otherwise be counted as usage.
MONITORING_HOSTS = ("10.0.0.2", "10.0.0.3", "10.0.0.4")
WATCHED_SUBSCRIBER = "lobby-cameras"
