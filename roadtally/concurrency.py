"""Submit independent Spark actions concurrently, so that short jobs share the cluster instead of queueing."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 9


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Map each item to ``action(item)`` in a thread pool. Actions inherit the caller's job group; errors propagate."""

    def run_in_session(item: Item) -> Result:
        # Spark looks up registered data sources in the calling thread's active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(run_in_session), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run the actions concurrently and wait for all of them to finish."""
    map_concurrently(spark, lambda action: action(), actions)
