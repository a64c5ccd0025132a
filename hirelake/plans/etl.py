"""Entry points for the end-to-end batch load.

Each stage overwrites its tables from the stored output of the previous stage, so a load that
fails at any point is safe to rerun. If a write fails, the table keeps its previous rows.
"""

from functools import partial

from pyspark.sql import DataFrame

from hirelake.concurrency import run_concurrently
from hirelake.plans.ingest import land_feeds, run_quarantine
from hirelake.plans.metrics import run_metrics
from hirelake.plans.quality import run_quality
from hirelake.plans.reporting import run_reporting
from hirelake.plans.transform import run_transform
from hirelake.sources.feeds import LandingZone
from hirelake.sources.lake import Lake


def run_etl(lake: Lake, landing: LandingZone) -> DataFrame:
    """Load the raw files through bronze, silver and gold, and return the time-to-hire table."""
    land_feeds(lake, landing)
    return run_transform(lake)


def run_full_pipeline(lake: Lake, landing: LandingZone) -> DataFrame:
    """Run the batch load and all downstream jobs, and return the data quality summary."""
    run_etl(lake, landing)
    downstream_jobs = (run_quality, run_metrics, run_reporting, run_quarantine)
    summary, *_ = run_concurrently(
        lake.spark, [partial(job, lake) for job in downstream_jobs]
    )
    return summary
