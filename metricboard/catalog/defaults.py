"""Parameters of the standard reports the catalog runs.

The catalog's report functions take only a session and a data location; the
tenant, project, window and run time they report on are these defaults and
can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportDefaults:
    # Run day of the refresh; windows are resolved at its date.
    as_of: dt.datetime = dt.datetime(2026, 12, 21)
    tenant_id: str = "6a1f3c52-90b4-4e1d-8c27-5d3e9fa04b61"
    project_slug: str = "velmar"
    # Aligned year code 'y' at the run day.
    time_range: str = "y"
    date_from: dt.date = dt.date(2025, 1, 1)
    date_to: dt.date = dt.date(2026, 1, 1)
    bots: str = "humans"
    limit: int = 200
    # Smaller cut-offs so that paging and top-k reports cut real rows.
    top_k: int = 10
    page_limit: int = 10
    page_offset: int = 5
    types: tuple[str, ...] = ("issues-opened", "pull_request-merged")
    metrics: tuple[str, ...] = ("activities", "commits", "pr-reviews", "pr-comments")
    shift: int = -3
    top_projects: int = 5
    backfill_from: dt.date = dt.date(2026, 11, 1)
    backfill_to: dt.date = dt.date(2026, 11, 30)
    extra: dict = field(default_factory=dict)


DEFAULTS = ReportDefaults()
