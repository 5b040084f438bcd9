"""Tests that corpus queries return the same rows when shuffle outputs are repeatedly lost."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

from siftmill.llm import queries
from tests.test_executor_loss import NUM_EXECUTOR_LOSSES, simulate_executor_loss

# Together, these cover iterative algorithms, salting, slicing and model training.
QUERIES = (
    queries.near_duplicate_classes,
    queries.nearest_embeddings,
    queries.predicted_languages,
    queries.source_mix,
    queries.token_counts,
)


def test_results_are_unchanged_by_executor_loss(cluster_like, data_root):
    def run_query(query) -> Counter:
        return Counter(query(cluster_like, str(data_root / "sf0.001")).collect())

    initial_conf = cluster_like.conf.getAll
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        baseline = list(pool.map(run_query, QUERIES))
        futures = [pool.submit(run_query, query) for query in QUERIES]
        for _ in range(NUM_EXECUTOR_LOSSES):
            wait(futures, timeout=2)
            simulate_executor_loss(cluster_like)
    assert [future.result() for future in futures] == baseline
    changed_conf = dict(cluster_like.conf.getAll.items() - initial_conf.items())
    assert changed_conf.keys() <= {"spark.sql.execution.arrow.maxBytesPerBatch"}
