"""Build and publish the mart from clean events or CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.operators import mart as steps
from martforge.operators.by_user import UserPartitionedEvents, kept_by_user
from martforge.operators.mart import HEAVY_THRESHOLD, PREVIEW_ROWS, TOP_RANKS
from martforge.operators.prepare import MART_INPUT_COLUMNS, drop_incomplete, replicate
from martforge.sources.csv_exports import read_exports
from martforge.sources.findings import findings_beside
from martforge.sources.scratch import scratch_scope
from martforge.sources.store import TableStore, publish

MART_TABLE = "mart"


def build_mart(
    events: DataFrame, threshold: int = HEAVY_THRESHOLD, top: int = TOP_RANKS
) -> DataFrame:
    """Return each category's top products among heavy users, joined to its price statistics across all users.

    ``events`` must be clean. Categories with no heavy-user events are omitted. The result is unsorted.
    The events are scanned three times for two or three columns each, and only counts are shuffled
    unless there are too many heavy users to broadcast.
    """
    return _assemble_mart(steps.heavy_activity(events, threshold), events, top)


def build_partitioned_mart(
    events: UserPartitionedEvents,
    threshold: int = HEAVY_THRESHOLD,
    top: int = TOP_RANKS,
) -> DataFrame:
    """Build the mart from user-partitioned events without shuffling them, regardless of the heavy-user count."""
    return _assemble_mart(events.heavy_activity(threshold), events.rows, top)


def publish_mart(
    events: DataFrame,
    output: str,
    *,
    optimized: bool = False,
    multiply: int = 1,
    threshold: int = HEAVY_THRESHOLD,
    top: int = TOP_RANKS,
) -> DataFrame:
    """Clean the events, build the mart, overwrite the one at ``output`` and return it sorted.

    ``optimized`` reads the source once into a cache partitioned by user, and produces the same rows.
    ``multiply`` replicates the clean events. The threshold is not scaled, so more users qualify as heavy.
    """
    events = replicate(prepare_mart_input(events), multiply)
    if optimized:
        with kept_by_user(events) as cached:
            return steps.sort_mart(
                publish(
                    build_partitioned_mart(cached, threshold, top), output, MART_TABLE
                )
            )
    with scratch_scope(events.sparkSession):
        return steps.sort_mart(
            publish(build_mart(events, threshold, top), output, MART_TABLE)
        )


def mart_from_csv(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    optimized: bool = False,
    multiply: int = 1,
    threshold: int = HEAVY_THRESHOLD,
    top: int = TOP_RANKS,
) -> DataFrame:
    """Publish the mart from the CSV exports at ``path``, print a preview and return the sorted mart."""
    with scratch_scope(spark), findings_beside(output):
        events = load_exports(spark, path)
        mart = publish_mart(
            events,
            output,
            optimized=optimized,
            multiply=multiply,
            threshold=threshold,
            top=top,
        )
    print_preview(mart)
    return mart


def load_exports(spark: SparkSession, path: str) -> DataFrame:
    """Load the mart input from CSV exports. The files are read and parsed once, eagerly."""
    return prepare_mart_input(read_exports(spark, path, columns=MART_INPUT_COLUMNS))


def prepare_mart_input(events: DataFrame) -> DataFrame:
    """Select the mart's input columns and drop incomplete events. Caching or copying prevents later column pruning."""
    return drop_incomplete(events.select(*MART_INPUT_COLUMNS))


def read_mart(spark: SparkSession, output: str) -> DataFrame:
    """Read and sort the mart at ``output``. Return an empty DataFrame if none has been published."""
    return steps.sort_mart(
        TableStore(spark, output).read(MART_TABLE, steps.MART_SCHEMA)
    )


def print_preview(mart: DataFrame, num_rows: int = PREVIEW_ROWS) -> None:
    """Print the first rows of the mart without truncating values."""
    steps.preview(mart, num_rows).show(num_rows, truncate=False)


def _assemble_mart(heavy_activity: DataFrame, events: DataFrame, top: int) -> DataFrame:
    top_products = steps.top_products(steps.product_demand(heavy_activity), top)
    return steps.attach_category_stats(top_products, steps.category_stats(events))
