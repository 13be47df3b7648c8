"""Period-based contributor metrics over an activity log, on Spark.

Start with ``metricboard.plans.leaderboard`` (one cell or a whole grid),
``metricboard.plans.refresh`` (a job file against a snapshot store) and
``metricboard.catalog`` (ready-made reports).
"""

__version__ = "0.1.0"
