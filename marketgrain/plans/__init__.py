"""Multi-step jobs that persist output (builds, refreshes and incremental updates), and SQL on the stored model."""
