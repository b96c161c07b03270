"""Markov chain attribution: each template's removal effect on the probability of a first click.

Journeys are aggregated into transition counts, which define an absorbing Markov chain from the
start state through templates to a click (conversion) or a drop-off. In the fundamental matrix N,
N[i, j] is the expected number of visits to j starting from i. The conversion probability from i is
the sum of N[i, j] * P(j -> click) over j, and the probability of reaching template t is
N[start, t] / N[t, t]. Removing t subtracts the product of its reach and conversion probabilities,
which requires solving only for row t of N.

N is dense and is never materialized. Templates are distributed across tasks, and each task solves
for its rows iteratively, in small batches, using the sparse transition counts.
"""

import math
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.functions.events import CLICK, RECIPIENT_KEY, SENT, is_event_type
from sendscope.operators.events import filter_events, deduplicate_events
from sendscope.operators.expand import range_array
from sendscope.operators.joins import lookup_join, global_aggregate, union_all
from sendscope.operators.running import Groups, running_last, running_max
from sendscope.session import get_parallelism
from sendscope.sources.dataset import Dataset
from sendscope.sources.workspace import materialize

_SOLVER_BATCH_SIZE = 32
_MAX_SEARCH_DIRECTIONS = 24
_SOLVER_TOLERANCE = 1e-14


def count_journey_transitions(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count ``source`` to ``target`` transitions in contact journeys up to the first click.

    A null source is the start state and a null target is the click. Drop-offs have no explicit
    transition; they are the difference between a template's visits and its outgoing transitions.
    """
    columns = [*RECIPIENT_KEY, "event_date"]
    templates = campaigns.select("campaign_id", "template").dropna()
    filtered_events = filter_events(events, SENT, CLICK, having=columns)
    deduplicated = deduplicate_events(
        filtered_events, *columns, is_event_type(CLICK).alias("is_click")
    )
    target = F.when(~F.col("is_click"), F.col("template"))
    journey_events = Groups.of(filtered_events, "contact_id").running(
        lookup_join(deduplicated, templates, "campaign_id", "inner").withColumn(
            "target", target
        ),
        ["event_date", "is_click", "event_id"],
        source=running_last(F.col("target"), include_current=False),
        already_won=running_max(F.col("is_click"), include_current=False),
    )
    transitions = journey_events.filter(~F.col("already_won").eqNullSafe(True))
    return (
        transitions.dropna(how="all", subset=["source", "target"])
        .groupBy("source", "target")
        .count()
    )


def compute_template_removal_effects(
    events: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute the click probability with and without each template, and its removal effect."""
    transitions = materialize(count_journey_transitions(events, campaigns))
    by_template = transitions.dropna(subset=["target"]).groupBy(
        F.col("target").alias("template")
    )
    visits = by_template.agg(F.sum("count").alias("visits"))
    num_tasks = max(
        1,
        min(
            get_parallelism(events.sparkSession),
            math.ceil(visits.count() / _SOLVER_BATCH_SIZE),
        ),
    )
    chain_counts = union_all(transitions.dropna(subset=["source"]), visits)
    replicated_counts = chain_counts.withColumn(
        "task", F.explode(range_array(F.lit(num_tasks)))
    )
    by_task = replicated_counts.repartition(num_tasks, "task").groupBy("task")
    absorption_stats = by_task.applyInArrow(
        lambda table: _compute_absorption_stats(table, num_tasks),
        "template string, stays double, wins double",
    )

    # A chain fitted to transition counts reproduces the observed conversions and visits per journey.
    journey_count = F.sum(F.when(F.col("source").isNull(), F.col("count")))
    conversion_count = F.sum(
        F.when(F.col("target").isNull(), F.col("count")).otherwise(0)
    )
    reach_prob = (
        F.col("visits") / global_aggregate(transitions, journey_count) / F.col("stays")
    )
    prob_after_removal = F.greatest(
        F.col("base_chance") - reach_prob * F.col("wins"), F.lit(0.0)
    )
    return (
        visits.join(absorption_stats, "template")
        .withColumn(
            "base_chance",
            global_aggregate(transitions, conversion_count / journey_count),
        )
        .select(
            "template",
            "visits",
            "base_chance",
            prob_after_removal.alias("chance_without"),
        )
        .withColumn("removal_effect", 1 - F.try_divide("chance_without", "base_chance"))
    )


def _compute_absorption_stats(chain_counts: pa.Table, num_tasks: int) -> pa.Table:
    """Compute N[t, t] (``stays``) and conversion probability (``wins``) for this task's templates.

    Transition counts are divided by the square roots of the source and target visit counts. This
    preserves N's diagonal and makes the system positive definite, which guarantees convergence.
    """
    templates = chain_counts.filter(pc.is_valid(chain_counts["template"])).sort_by(
        "template"
    )
    transitions = chain_counts.filter(pc.is_valid(chain_counts["source"]))
    transitions = transitions.sort_by(
        [("source", "ascending"), ("target", "ascending")]
    )
    size = len(templates)
    sqrt_visits = np.sqrt(templates["visits"].to_numpy())
    sources, targets = (
        pc.index_in(transitions[column], templates["template"])
        .fill_null(size)
        .to_numpy()
        for column in ("source", "target")
    )
    weights = (
        transitions["count"].to_numpy()
        / sqrt_visits[sources]
        / np.append(sqrt_visits, 1)[targets]
    )

    def apply_transitions(rows: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(targets, row[sources] * weights, size + 1) for row in rows]
        )

    assigned_indices = np.arange(chain_counts["task"][0].as_py(), size, num_tasks)
    expected_visits, conversion_probs = [], []
    for batch in np.array_split(
        assigned_indices, math.ceil(len(assigned_indices) / _SOLVER_BATCH_SIZE)
    ):
        is_start = batch[:, None] == np.arange(size)
        rows = _solve_gcr(
            lambda x: x - apply_transitions(x)[:, :size], is_start.astype(float)
        )
        expected_visits.extend(rows[is_start])
        conversion_probs.extend(apply_transitions(rows)[:, size] / sqrt_visits[batch])
    return pa.table(
        {
            "template": templates["template"].take(assigned_indices),
            "stays": expected_visits,
            "wins": conversion_probs,
        }
    )


def _solve_gcr(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` row-wise using the generalized conjugate residual (GCR) method."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right)[:, None]

    solution, residual = np.zeros_like(rhs), rhs
    directions = deque(maxlen=_MAX_SEARCH_DIRECTIONS)
    while (is_unconverged := dot(residual, residual) > _SOLVER_TOLERANCE**2).any():
        direction = residual * is_unconverged
        image = matvec(direction)
        for prev_direction, prev_image in directions:
            beta = dot(image, prev_image)
            direction = direction - beta * prev_direction
            image = image - beta * prev_image
        norm = np.where(is_unconverged, np.sqrt(dot(image, image)), 1)
        direction, image = direction / norm, image / norm
        step_size = dot(residual, image)
        solution = solution + step_size * direction
        residual = residual - step_size * image
        directions.append((direction, image))
    return solution


def run_template_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute first clicks to templates using Markov chain removal effects."""
    data = Dataset(spark, data_dir)
    return compute_template_removal_effects(data.events, data.campaigns)
