"""Cluster each assembly's members by voting record, using the best of several k-means++ runs.

Distances use the kernel trick. The squared distance from a member to the centroid of a cluster
(``camp``) is the member's squared norm, minus twice their mean dot product with the cluster's
members, plus the mean dot product within the cluster. The centroids, which have one dimension per
voting, are therefore never materialized.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.models.geometry import (
    MAX_BALLOTS_PER_TASK,
    Assemblies,
    ConvergenceError,
    Method,
    Votes,
    lots,
)
from rollcall.operators.lookups import look_up
from rollcall.schemas import DOUBLE, INT, struct
from rollcall.workspace import materialize_iteration

# Distances are rounded before comparison so that results do not depend on summation order.
_DECIMALS = 6

_N_RUNS = 8


@dataclass(frozen=True)
class _KMeansRuns(Method):
    """K-means++, vectorized across all runs.

    Initialization alternates between sampling a seed and computing distances to the seeds. Each
    later pass assigns every member to the nearest cluster. A run stops early if it would leave a
    cluster empty.
    """

    n_camps: int
    max_passes: int
    columns = struct(camp=INT, distance=DOUBLE)

    @property
    def state(self) -> np.dtype:
        run_dtypes = {
            "camp": np.int32,
            "before": np.int32,
            "gap": float,
            "has_stopped": bool,
        }
        fields = [(name, dtype, _N_RUNS) for name, dtype in run_dtypes.items()]
        return np.dtype([*fields, ("luck", float, (self.n_camps, _N_RUNS))])

    def _draws(self, step: int) -> bool:
        return step < 2 * self.n_camps and step % 2 == 0

    def _flags(self, labels: np.ndarray) -> np.ndarray:
        return labels[..., None] == np.arange(self.n_camps)

    def start(self, members: pd.DataFrame) -> np.ndarray:
        state = np.zeros(len(members), self.state)
        state["camp"], state["before"], state["gap"] = -1, -1, 1
        # Weighted sampling: maximizing squared distance ("gap") times this factor selects a member
        # with probability proportional to that squared distance.
        random_factors = -1 / np.log(lots(members["member_id"], self.n_camps * _N_RUNS))
        state["luck"] = random_factors.reshape(state["luck"].shape)
        return state

    def visit(self, votes: Votes, state: np.ndarray) -> np.ndarray:
        cluster_sums = votes.centred @ self._flags(state["camp"]).reshape(
            len(state), -1
        )
        return np.column_stack(
            [(votes.centred**2).sum(axis=0), votes.centred.T @ cluster_sums]
        )

    def summarize(self, state: np.ndarray, sums: np.ndarray, step: int) -> np.ndarray:
        if self._draws(step):
            return (state["gap"] * state["luck"][:, step // 2]).max(axis=0)
        current = self._flags(state["camp"])
        previous = self._flags(state["before"])
        stats = (
            current,
            current * sums[:, 1:].reshape(current.shape),
            previous,
            current != previous,
        )
        return np.sum(stats, axis=1).ravel()

    def merge(self, summaries: np.ndarray, step: int) -> np.ndarray:
        return summaries.max(axis=0) if self._draws(step) else summaries.sum(axis=0)

    def advance(
        self, state: np.ndarray, sums: np.ndarray, summary: np.ndarray, step: int
    ) -> bool:
        if self._draws(step):
            sampling_keys = state["gap"] * state["luck"][:, step // 2]
            state["camp"][(sampling_keys == summary) & (sampling_keys > 0)] = step // 2
            return False

        sizes, within_dots, previous_sizes, n_reassigned = summary.reshape(
            4, _N_RUNS, self.n_camps
        )
        member_dots = sums[:, 1:].reshape(-1, *sizes.shape)
        divisor = sizes.clip(min=1)
        distances = (
            sums[:, :1, None] - 2 * member_dots / divisor + within_dots / divisor**2
        ).clip(min=0)
        masked_distances = np.where(sizes > 0, distances.round(_DECIMALS), np.inf)
        if step < 2 * self.n_camps - 1:
            state["gap"] = masked_distances.min(axis=2)
            return False

        if not n_reassigned.any():
            # The run whose centroids explain the most variance has the lowest inertia.
            best_run = (within_dots / divisor).sum(axis=1).round(_DECIMALS).argmax()
            state["camp"][:, 0] = state["camp"][:, best_run]
            state["gap"][:, 0] = distances[
                np.arange(len(state)), best_run, state["camp"][:, 0]
            ]
            return True
        if step >= self.max_passes:
            raise ConvergenceError(f"the camps have not settled after {step} passes")
        state["has_stopped"] |= ((sizes == 0) & (previous_sizes > 0)).any(axis=1)
        state["before"] = np.where(state["has_stopped"], state["before"], state["camp"])
        state["camp"] = np.where(
            state["has_stopped"], state["before"], masked_distances.argmin(axis=2)
        )
        return False

    def result(self, state: np.ndarray) -> dict[str, np.ndarray]:
        return {"camp": state["camp"][:, 0], "distance": state["gap"][:, 0]}


def cluster_members(
    votings: DataFrame,
    n_clusters: int = 4,
    max_passes: int = 500,
    max_ballots_per_task: int = MAX_BALLOTS_PER_TASK,
) -> DataFrame:
    """Return each member's cluster and squared distance to its centroid.

    A cluster's ID is its smallest ``member_id``. An assembly has fewer than ``n_clusters`` clusters
    only if it has fewer distinct voting records. The job fails if assignments have not converged
    after ``max_passes``.
    """
    members = materialize_iteration(
        Assemblies(votings, max_ballots_per_task).fit(
            _KMeansRuns(n_clusters, max_passes)
        )
    )
    cluster_keys = ["assembly_id", "camp"]
    cluster_ids = members.groupBy(*cluster_keys).agg(
        F.min("member_id").alias("cluster_id")
    )
    assignments = look_up(members, cluster_ids, cluster_keys)
    return assignments.select("member_id", "assembly_id", "cluster_id", "distance")
