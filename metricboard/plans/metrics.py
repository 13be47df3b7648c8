"""The built-in leaderboard metrics, described as data.

A metric is a label, the activity types that take part, whether commit
types among them must be on the main branch, and the key whose distinct
values are counted. Any number of metrics can be evaluated over one scan:
each activity is tagged with ``(metric, key)`` for every metric it takes
part in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricboard.functions.columns import url_base
from metricboard.operators.filters import COMMIT_TYPES, ISSUE_PR_TYPES, contribution_key, on_main_branch

METRIC_NAME_PREFIX = "contr-lead-"


@dataclass(frozen=True)
class Metric:
    label: str
    types: tuple[str, ...]
    key: Callable[[], Column]
    main_branch_types: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return METRIC_NAME_PREFIX + self.label

    def takes_part(self, main_flag: Column | None = None) -> Column:
        """Row predicate: a listed type, on the main branch where required."""
        typ = F.col("type")
        plain = [t for t in self.types if t not in self.main_branch_types]
        cond = typ.isin(plain) if plain else F.lit(False)
        if self.main_branch_types:
            main = on_main_branch() if main_flag is None else main_flag
            cond = cond | (typ.isin(list(self.main_branch_types)) & main)
        return cond


def _url_key() -> Column:
    return url_base(F.col("url"))


def _id_key() -> Column:
    return F.col("id").cast("string")


BUILTIN: dict[str, Metric] = {
    m.label: m
    for m in (
        Metric("activities", ISSUE_PR_TYPES + COMMIT_TYPES, lambda: contribution_key(True),
               COMMIT_TYPES),
        Metric("commits", COMMIT_TYPES, lambda: contribution_key(False), COMMIT_TYPES),
        Metric("issues-opened", ("issues-opened",), _url_key),
        Metric("issues-closed", ("issues-closed",), _url_key),
        Metric("prs-opened", ("pull_request-opened",), _url_key),
        Metric("prs-closed", ("pull_request-closed",), _url_key),
        Metric("prs-merged", ("pull_request-merged",), _url_key),
        Metric("pr-reviews", ("pull_request-reviewed",), _url_key),
        Metric("pr-comments", ("pull_request-comment", "pull_request-review-thread-comment"),
               _id_key),
    )
}

LABELS: tuple[str, ...] = tuple(BUILTIN)


def metric(label_or_name: str) -> Metric:
    """Look a metric up by label (``activities``) or name (``contr-lead-activities``)."""
    label = label_or_name
    if label.startswith(METRIC_NAME_PREFIX):
        label = label[len(METRIC_NAME_PREFIX):]
    try:
        return BUILTIN[label]
    except KeyError:
        raise ValueError(f"unknown metric {label_or_name!r}") from None


def all_types(metrics: Iterable[Metric]) -> list[str]:
    seen: dict[str, None] = {}
    for m in metrics:
        for t in m.types:
            seen.setdefault(t, None)
    return list(seen)


def tag_metrics(rows: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """One row per (activity, metric it takes part in) with that metric's key.

    The JSON attributes are parsed once, and only for commit rows.
    """
    needs_main = any(m.main_branch_types for m in metrics)
    if needs_main:
        rows = rows.withColumn(
            "_main",
            F.when(F.col("type").isin(list(COMMIT_TYPES)), on_main_branch()).otherwise(F.lit(False)))
    main = F.col("_main") if needs_main else None
    tags = F.array(*[
        F.when(m.takes_part(main), F.struct(F.lit(m.label).alias("metric"), m.key().alias("key")))
        for m in metrics
    ])
    tagged = rows.withColumn("_tag", F.explode(tags)).where(F.col("_tag").isNotNull())
    tagged = tagged.withColumn("metric", F.col("_tag.metric")).withColumn("key", F.col("_tag.key"))
    drop = ["_tag"] + (["_main"] if needs_main else [])
    return tagged.drop(*drop)
