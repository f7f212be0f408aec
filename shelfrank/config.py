"""Domain settings of the best-seller report.

Everything an operator needs to know about platforms, categories and the
ranking policy lives here, so operators never carry domain literals of their
own. A frozen dataclass keeps a run's settings immutable and hashable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Source table prefix of each platform and the platform ID stamped on its rows.
PLATFORM_IDS: dict[str, int] = {"TM": 1, "JD": 2, "FS": 3}

# The six ranked standard categories, in the order the report lists them:
# shampoo, hair care, body wash, toothpaste, skin care, imported Japanese snacks.
CATEGORIES: tuple[str, ...] = ("洗发", "护发", "沐浴露", "牙膏", "护肤品", "日本进口零食")

# Category ranked by comment count on the index-ranked platforms.
SNACK_CATEGORY = "日本进口零食"

# productSpec text of a product that is no longer listed.
DELISTED_MARKER = "此商品已下架"

# Crawl-time text stamped on rows whose time is null or empty; it sorts after
# every real crawl time, so it never wins a "first time" comparison by accident.
MISSING_TIME = "3000-12-30T00:00:00.4827679+08:00"

# Run status codes of the run log.
STATUS_SUBMITTED = 0
STATUS_FINISHED = 1
STATUS_RUNNING = 2
STATUS_FAILED = 3
STATUS_SKIPPED = 4
STATUS_NAMES: dict[int, str] = {
    STATUS_SUBMITTED: "submitted",
    STATUS_FINISHED: "finished",
    STATUS_RUNNING: "running",
    STATUS_FAILED: "failed",
    STATUS_SKIPPED: "skipped",
}

# Metric and direction of each ranking policy, per platform; "*" is the
# default for categories not listed and platforms not listed.
LIVE_POLICY: dict[int, dict[str, tuple[str, str]]] = {
    1: {"*": ("monthlySales", "desc")},
    2: {"*": ("index", "asc"), SNACK_CATEGORY: ("commentCount", "desc")},
    3: {"*": ("index", "asc"), SNACK_CATEGORY: ("commentCount", "desc")},
}
LEGACY_POLICY: dict[int, dict[str, tuple[str, str]]] = {
    1: {"*": ("monthlySales", "desc")},
    2: {"*": ("index", "desc"), SNACK_CATEGORY: ("commentCount", "desc")},
    3: {"*": ("index", "desc"), SNACK_CATEGORY: ("commentCount", "desc")},
}
DEFAULT_METRIC: tuple[str, str] = ("commentCount", "desc")


@dataclass(frozen=True)
class ReportConfig:
    """Settings of one report run.

    ``as_of`` and ``run_id`` are explicit so that a run is repeatable: the
    same inputs and settings always give the same rows.
    """

    run_id: str
    as_of: dt.date
    look_back_days: int = 15
    top_k: int = 100
    platforms: tuple[int, ...] = (1, 2, 3)
    categories: tuple[str, ...] = CATEGORIES
    policy: dict[int, dict[str, tuple[str, str]]] = field(
        default_factory=lambda: LIVE_POLICY, hash=False, compare=False
    )
    # Platforms whose listing time prefers the first comment over the first crawl.
    comment_time_platforms: tuple[int, ...] = (1, 2)
    # Platforms whose report carries comment provinces.
    province_platforms: tuple[int, ...] = (2,)
    # Limit side tables (comments, history, hot sellers) to the look-back too.
    side_tables_recent: bool = False

    @property
    def cutoff_date_text(self) -> str:
        """First day of the look-back window as ``yyyy-MM-dd`` text."""
        return (self.as_of - dt.timedelta(days=self.look_back_days)).isoformat()

    def metric_for(self, platform_id: int, category: str) -> tuple[str, str]:
        by_category = self.policy.get(platform_id)
        if by_category is None:
            return DEFAULT_METRIC
        return by_category.get(category, by_category.get("*", DEFAULT_METRIC))
