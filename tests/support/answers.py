"""Run queries concurrently on one dataset, since planning dominates runtime on small tables."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from shelfgauge.queries.lookup import all_queries
from tests.support.plans import get_physical_plan, record_writes, written_frames


@dataclass
class Answer:
    """A query's collected rows and physical plans, usable in place of its DataFrame in assertions."""

    columns: list[str]
    rows: list
    plans: list[str]

    def collect(self):
        return self.rows


class QueryResults:
    """Results of the named queries on the tables at ``path``.

    A failed query raises only when its own result is accessed.
    """

    def __init__(self, spark, path, names):
        def run_query(name):
            with written_frames() as writes:
                df = all_queries()[name](spark, path)
            plans = [*(write.plan for write in writes), get_physical_plan(df)]
            return Answer(df.columns, df.collect(), plans)

        self.path = path
        with record_writes(), ThreadPoolExecutor(6) as pool:
            self._futures = {name: pool.submit(run_query, name) for name in names}

    def __getitem__(self, name):
        return self._futures[name].result()
