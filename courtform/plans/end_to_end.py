"""End-to-end pipeline: run collection, parsing and prediction on a fetch log to produce backtest accuracy."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from courtform.layout import BOX_SCORE
from courtform.operators.links import filter_by_kind
from courtform.plans.crawl import collect_pages, read_store
from courtform.plans.games import append_new_pages, read_games
from courtform.plans.prediction import evaluate
from courtform.sources.tables import exists, touch

STAGES = ("collect", "parse", "predict")

logger = logging.getLogger(__name__)


def run_stages(
    fetch_log: DataFrame, folder: str, run_name: str, stages: Collection[str] = STAGES
) -> list[str]:
    """Run the given stages in pipeline order, each on the previous stage's output, and return those that were executed.

    Each stage writes a marker file on completion. Rerunning with the same ``run_name`` skips completed stages and
    runs the rest; use a new name to process new fetches through all stages.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown_stages))}")
    spark = fetch_log.sparkSession
    stage_runners = {
        "collect": lambda: collect_pages(fetch_log, folder),
        "parse": lambda: append_new_pages(
            filter_by_kind(read_store(spark, folder), BOX_SCORE), folder
        ),
        "predict": lambda: evaluate(read_games(spark, folder), folder),
    }
    executed_stages = []
    for stage in STAGES:
        marker_path = f"{folder}/runs/{run_name}/{stage}.done"
        if stage in stages and not exists(spark, marker_path):
            logger.info("Starting stage %s of run %s", stage, run_name)
            stage_runners[stage]()
            touch(spark, marker_path)
            executed_stages.append(stage)
    return executed_stages


def read_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accuracy table written by the last completed prediction stage."""
    return spark.read.parquet(f"{folder}/accuracy")
