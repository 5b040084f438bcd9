"""Test that query results are unaffected by repeated loss of shuffle outputs and cached blocks."""

from concurrent.futures import ThreadPoolExecutor, wait

from siftmill.registry import discover_queries
from tests.comparing import CollectedResult

# Together, these queries cover every operator that salts, slices, iterates or writes.
QUERY_NAMES = (
    "cascade_orphans",
    "clean_orders",
    "customer_identity_groups",
    "order_status_history",
    "products_bought_together",
    "profile_numeric",
)

# Spark aborts a stage after four consecutive failed attempts.
NUM_EXECUTOR_LOSSES = 3


def simulate_executor_loss(spark) -> None:
    """Drop the shuffle outputs and cached blocks of the local session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_results_are_unchanged_after_executor_loss(cluster_like, odd):
    queries = discover_queries()

    def run_query(name: str) -> CollectedResult:
        return CollectedResult(queries[name](cluster_like, odd.folder))

    with ThreadPoolExecutor(len(QUERY_NAMES)) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERY_NAMES}
        for _ in range(NUM_EXECUTOR_LOSSES):
            wait(futures.values(), timeout=2)
            simulate_executor_loss(cluster_like)
    for name, future in futures.items():
        odd.assert_matches(future.result(), name)
