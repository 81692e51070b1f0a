"""End-to-end jobs: the device publisher, the hourly job and the backfill."""
