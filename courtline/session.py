"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session clock (stored times are zoneless wall
# clocks), adaptive execution for runtime join and partition choices. Python
# call-site capture is off: it costs several JVM round trips per column
# expression, which dominates building the larger job plans on the driver.
DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "courtline", **conf: str) -> SparkSession:
    """Get or create a session with the defaults above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
