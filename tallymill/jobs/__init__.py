"""Command-line jobs. Run one with ``python -m tallymill.jobs.<name>`` or with ``spark-submit``."""
