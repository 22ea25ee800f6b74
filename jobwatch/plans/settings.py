"""Default parameters of the scheduled monitor runs."""

from datetime import datetime

# Poll time of the run that follows an export: midnight after its last day.
DEFAULT_AS_OF = datetime(2026, 3, 1, 0, 0, 0)
# Lookback of a failure-collection poll, in minutes (one day).
DEFAULT_LOOKBACK_MINUTES = 1440
# Server named in alert subjects and bodies.
DEFAULT_SERVER_NAME = "SQLPRD-0001"
# Recipient of digests whose job has no alert address.
DEFAULT_ALERT_ADDRESS = "ops@example.net"
# Mail profile of the outbox rows.
DEFAULT_MAIL_PROFILE = "Default Public Profile"
