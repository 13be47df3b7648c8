"""Row predicates over the activity log and the member dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricboard.functions.columns import day_start, json_flag

# Issue and pull-request activity types that always count as contributions.
ISSUE_PR_TYPES = (
    "issue-comment", "issues-closed", "issues-opened",
    "pull_request-closed", "pull_request-comment", "pull_request-merged",
    "pull_request-opened", "pull_request-review-thread-comment", "pull_request-reviewed",
)
# Commit activity types; they count only on the main branch.
COMMIT_TYPES = ("committed-commit", "co-authored-commit", "authored-commit")
AUTHORED_COMMIT = "authored-commit"
PARENTED_COMMITS = ("committed-commit", "co-authored-commit")
MAIN_BRANCH_FIELD = "isMainBranch"

# Bot predicates as a job file writes them, mapped to the named policies.
BOT_PREDICATES = {
    "!= true": "humans",
    "= false": "humans",
    "is false": "humans",
    "in (true, false)": "all",
    "is not null": "all",
}


def of_type(*types: str) -> Column:
    """Activity type equals one of ``types`` exactly."""
    if not types:
        raise ValueError("of_type needs at least one type")
    return F.col("type").isin(list(types))


def on_main_branch() -> Column:
    return json_flag(F.col("attributes"), MAIN_BRANCH_FIELD)


def is_contribution() -> Column:
    """The nine issue/PR types, or a commit type on the main branch."""
    return of_type(*ISSUE_PR_TYPES) | (of_type(*COMMIT_TYPES) & on_main_branch())


def for_tenant(tenant_id: str | Column) -> Column:
    value = tenant_id if isinstance(tenant_id, Column) else F.lit(tenant_id)
    return F.col("tenantid") == value


def is_live() -> Column:
    return F.col("deletedat").isNull()


def in_window(ts: Column | str, lo: dt.date | Column, hi: dt.date | Column) -> Column:
    """``lo <= ts < hi`` with both bounds at midnight; never ``between``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (t >= day_start(lo)) & (t < day_start(hi))


def policy_name(predicate: str | None) -> str | None:
    """Named policy of a bot predicate or name; None when not recognised."""
    if predicate is None:
        return None
    text = " ".join(predicate.strip().lower().split())
    if text in ("humans", "all"):
        return text
    return BOT_PREDICATES.get(text)


def bot_policy(mode: str | Column, is_bot: Column | None = None) -> Column:
    """Member predicate: 'humans' keeps is_bot = false, 'all' a known flag.

    A member whose flag is NULL passes neither. ``mode`` may also be a
    column holding the policy name per row (bulk plans carry it per cell).
    """
    flag = F.col("is_bot") if is_bot is None else is_bot
    if isinstance(mode, Column):
        return F.coalesce(
            ((mode == F.lit("humans")) & (flag == F.lit(False)))
            | ((mode == F.lit("all")) & flag.isNotNull()),
            F.lit(False),
        )
    name = policy_name(mode)
    if name == "humans":
        return F.coalesce(flag == F.lit(False), F.lit(False))
    if name == "all":
        return flag.isNotNull()
    raise ValueError(f"unknown bot policy {mode!r}")


def for_projects(*slugs: str) -> Column:
    """Project slug equals one of ``slugs`` exactly (on the project dimension)."""
    return F.col("project_slug").isin(list(slugs))


def contribution_key(fallback: bool = True) -> Column:
    """What a contribution counts as.

    ``sourceid`` for authored commits, ``sourceparentid`` for committed and
    co-authored ones (never falling back when NULL), otherwise the event id,
    or NULL when ``fallback`` is off.
    """
    typ = F.col("type")
    expr = (
        F.when(typ == F.lit(AUTHORED_COMMIT), F.col("sourceid"))
        .when(typ.isin(list(PARENTED_COMMITS)), F.col("sourceparentid"))
    )
    return expr.otherwise(F.col("id").cast("string")) if fallback else expr
