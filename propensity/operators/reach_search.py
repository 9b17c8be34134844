"""Approximate nearest-neighbour search for external queries, with measured recall.

Limiting the search radius to a fraction (the *reach*) of the distance to the k-th neighbour loses little recall on
data of low intrinsic dimension, but much more on data of high intrinsic dimension. A sample of queries is therefore
also searched exactly, over the same cells, and the reach is increased until recall meets the target. Points and
queries have the same format as in ``neighbor_join``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from propensity.kernels.cell_search import TIE
from propensity.kernels.matches import Nearest
from propensity.operators import neighbor_join as join
from propensity.operators.encoding import Design
from propensity.runtime import cached, run_concurrently, local_table, shared_result

log = logging.getLogger(__name__)

_AUDIT_SCHEMA = (
    "reach double, n_audited long, recall double, recall_low double, is_used boolean"
)


@dataclass(frozen=True)
class AuditedReach:
    """Approximate nearest-neighbour search that selects its reach by auditing recall.

    Attributes:
        reaches: Reaches to try, in order. Falls back to exact search if none passes or under two queries are audited.
        min_recall: Minimum required value of the estimated recall minus two standard errors.
        audit_every: Queries whose ID is a multiple of this value are audited against all points.
        cell_size: See ``neighbor_join``.
    """

    reaches: Sequence[float] = (0.6, 0.8)
    min_recall: float = 0.95
    audit_every: int = 20
    cell_size: int | None = None

    def lists(
        self, points: DataFrame, queries: DataFrame, design: Design, k: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return each query's ``k`` nearest points, in ``neighbor_join`` format, and the recall audit.

        The audit has one row per ``reach`` tried, with ``n_audited``, ``recall``, its lower bound ``recall_low``, and
        ``is_used``, which marks the reach that produced the results. Both DataFrames are empty if there are no points.
        """
        create_df = partial(local_table, points.sparkSession)
        audit_rows = []
        with join.in_cells(points, design, k, self.cell_size) as cells:
            if cells is None:
                return create_df([], join.ANSWER_SCHEMA), create_df(
                    audit_rows, _AUDIT_SCHEMA
                )
            with cached(join.with_cell(queries, cells.tree)) as assigned_queries:
                audit_queries = assigned_queries.filter(
                    col("id") % self.audit_every == 0
                )
                search = partial(
                    join.search_cells, cells, assigned_queries, design, Nearest(k)
                )
                get_ground_truth = shared_result(
                    partial(
                        join.search_cells, cells, audit_queries, design, Nearest(k), 1.0
                    )
                )
                for reach in self.reaches if audit_queries.count() > 1 else ():
                    approx_df, exact_df = run_concurrently(
                        points.sparkSession, partial(search, reach), get_ground_truth
                    )
                    metrics = _recall(approx_df, exact_df)
                    passed = metrics.recall_low >= self.min_recall
                    log.info(
                        "a reach of %s %s its audit: %s",
                        reach,
                        "passes" if passed else "fails",
                        metrics,
                    )
                    audit_rows.append((reach, *metrics, passed))
                    if passed:
                        return approx_df, create_df(audit_rows, _AUDIT_SCHEMA)
                return search(1.0), create_df(audit_rows, _AUDIT_SCHEMA)


def _recall(approx_df: DataFrame, exact_df: DataFrame) -> Row:
    """Compute ``n_audited``, ``recall`` and ``recall_low``. Points tied with the true k-th neighbour count as hits."""
    radii_df = exact_df.selectExpr(
        "id", f"array_max(distances) * {TIE}D AS radius", "size(distances) AS n_true"
    )
    recall_df = radii_df.join(approx_df, "id").selectExpr(
        "size(filter(distances, d -> d <= radius)) / n_true AS share"
    )
    lower_bound_sql = (
        "avg(share) - 2 * stddev_samp(share) / sqrt(count(*)) AS recall_low"
    )
    return recall_df.selectExpr(
        "count(*) AS n_audited", "avg(share) AS recall", lower_bound_sql
    ).first()
