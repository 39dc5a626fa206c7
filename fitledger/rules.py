"""Business rules as frozen parameter objects.

Every date, threshold, weight and code used by the reports lives here, so a
report is a function of its input tables and one of these objects.  The
``AS_WRITTEN`` presets reproduce the historical report definitions, defects
included; the ``CORRECTED`` presets repair them (see each field's comment).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class DateWindow:
    """Calendar days ``start..end``, both ends included."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _date(self.start))
        object.__setattr__(self, "end", _date(self.end))
        if self.end < self.start:
            raise ValueError(f"window ends before it starts: {self.start}..{self.end}")

    @property
    def end_exclusive(self) -> dt.date:
        return self.end + dt.timedelta(days=1)


@dataclass(frozen=True)
class BonusTier:
    """Pay ``bonus`` to coaches of ``occupation`` whose counted sessions reach ``min_sessions``."""

    occupation: str
    min_sessions: int
    bonus: int


# Class bonus tiers of the settlement: full-timers 84+ -> 20, 72..83 -> 12;
# part-timers 40+ -> 4, 24..39 -> 2; everyone else 0.
DEFAULT_TIERS: tuple[BonusTier, ...] = (
    BonusTier("fulltime", 84, 20),
    BonusTier("fulltime", 72, 12),
    BonusTier("parttime", 40, 4),
    BonusTier("parttime", 24, 2),
)

# Courses whose finished, normal sessions earn the course bonus in the
# 2019-06-26..2019-07-25 pay period.
DEFAULT_ELIGIBLE_COURSES: tuple[str, ...] = (
    "5a1c0000c0c5000000000100",
    "5a1fd41fc0c5000000000125",
    "5a23a83ec0c500000000014a",
    "5a2b507cc0c5000000000194",
    "5a2f249bc0c50000000001b9",
    "5a32f8bac0c50000000001de",
    "5a3aa0f8c0c5000000000228",
    "5a3e7517c0c500000000024d",
    "5a49f174c0c50000000002bc",
    "5a60ea2ec0c500000000039a",
)

ONLINE = "上线"  # roster status of an active ("online") coach


@dataclass(frozen=True)
class SettlementRules:
    """Parameters of the class settlement and the course bonus counts.

    ``dedupe_abnormal``: count an abnormal session once per coach instead of
    once per joined row.  ``bonus_on_total_only``: pay the bonus on the coach
    total row only, not on each venue row as well.
    """

    period: DateWindow = DateWindow("2019-06-26", "2019-07-25")
    snapshot: dt.date = dt.date(2019, 7, 24)
    tiers: tuple[BonusTier, ...] = DEFAULT_TIERS
    finished_status: int = 2
    online_status: str = ONLINE
    fulltime: str = "fulltime"
    total_label: str = "all"
    eligible_courses: tuple[str, ...] = DEFAULT_ELIGIBLE_COURSES
    dedupe_abnormal: bool = False
    bonus_on_total_only: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "snapshot", _date(self.snapshot))
        for occupation in {t.occupation for t in self.tiers}:
            mins = [t.min_sessions for t in self.tiers if t.occupation == occupation]
            if len(set(mins)) != len(mins):
                raise ValueError(f"repeated tier threshold for {occupation}")


SETTLEMENT_AS_WRITTEN = SettlementRules()
SETTLEMENT_CORRECTED = replace(SETTLEMENT_AS_WRITTEN, dedupe_abnormal=True, bonus_on_total_only=True)


@dataclass(frozen=True)
class FollowerBands:
    """Follower-count lower bounds and their points; below the first bound gives ``base``."""

    bounds: tuple[int, ...] = (500, 1000, 5000, 10000, 50000, 100000, 250000, 500000, 1000000)
    points: tuple[int, ...] = (10, 20, 30, 50, 60, 70, 80, 90, 100)
    base: int = 1
    null_points: int = 100  # as written, unknown followers fall into the top band

    def __post_init__(self) -> None:
        if len(self.bounds) != len(self.points):
            raise ValueError("each follower bound needs its points")
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError("follower bounds must be strictly ascending")


@dataclass(frozen=True)
class FeatureCaps:
    """Upper caps of the capped features."""

    year_posts: int = 3000
    campaign_posts: int = 400
    likes_sent: int = 253509


@dataclass(frozen=True)
class ScoreModel:
    """Weights and divisors of the five score components (divisors are fixed constants)."""

    follower_weight: float = 0.3
    engagement_divisor: float = 2943866
    engagement_scale: float = 40
    content_divisor: float = 43460
    content_scale: float = 60
    verify_points: int = 33
    verify_weight: float = 0.1
    penalty_divisor: float = 36090
    penalty_scale: float = 60
    inactivity_points: int = -10

    def __post_init__(self) -> None:
        for name in ("engagement_divisor", "content_divisor", "penalty_divisor"):
            if getattr(self, name) == 0:
                raise ValueError(f"{name} must not be zero")


# Moderation labels that count as misconduct.  As written the list held the
# literal 388.389, which matches neither 388 nor 389.
BAD_LABELS_AS_WRITTEN: tuple[int, ...] = (37, 59, 322, 386, 417)
BAD_LABELS_CORRECTED: tuple[int, ...] = (37, 59, 322, 386, 388, 389, 417)


@dataclass(frozen=True)
class CommunityRules:
    """Parameters of the community score.

    ``sent_window_end_inclusive``: as written, time stamps of sent comments,
    bookmarks, likes and featured posts are compared with a bare end date, so
    the year's last day is lost; corrected keeps it.
    ``verification_bound_as_written``: as written the upper bound of the
    verification window formats the pass time with minutes in the month's place.
    ``null_counters_as_zero``: treat a NULL engagement counter of a post as 0.
    """

    year: DateWindow = DateWindow("2018-08-26", "2019-08-25")
    week: DateWindow = DateWindow("2019-08-19", "2019-08-25")
    level_snapshot: dt.date = dt.date(2019, 8, 19)
    activity_snapshot: dt.date = dt.date(2019, 8, 28)
    bands: FollowerBands = FollowerBands()
    caps: FeatureCaps = FeatureCaps()
    model: ScoreModel = ScoreModel()
    bad_labels: tuple[int, ...] = BAD_LABELS_AS_WRITTEN
    removed_state: int = -20
    counted_unmark: int = 1
    campaign_hashtag: str = "operation"
    comment_target: str = "entry"
    bookmark_target: str = "entry"
    like_target: str = "Entry"
    punish_decision: str = "punish"
    verified_state: int = 20
    excluded_verification_subtype: str = "5c8f3a107b92000000000005"
    sent_window_end_inclusive: bool = False
    verification_bound_as_written: bool = True
    null_counters_as_zero: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "level_snapshot", _date(self.level_snapshot))
        object.__setattr__(self, "activity_snapshot", _date(self.activity_snapshot))


COMMUNITY_AS_WRITTEN = CommunityRules()
COMMUNITY_CORRECTED = replace(
    COMMUNITY_AS_WRITTEN,
    bands=replace(FollowerBands(), null_points=1),
    bad_labels=BAD_LABELS_CORRECTED,
    sent_window_end_inclusive=True,
    verification_bound_as_written=False,
    null_counters_as_zero=True,
)


@dataclass(frozen=True)
class SnapshotPair:
    """An older and a newer snapshot date to compare."""

    old: dt.date
    new: dt.date

    def __post_init__(self) -> None:
        object.__setattr__(self, "old", _date(self.old))
        object.__setattr__(self, "new", _date(self.new))


ASSIGNMENT_SNAPSHOTS = SnapshotPair("2019-07-23", "2019-07-24")
LEVEL_SNAPSHOTS = SnapshotPair("2019-08-18", "2019-08-19")
REACTION_SNAPSHOTS = SnapshotPair("2019-08-27", "2019-08-28")


@dataclass(frozen=True)
class AudienceRules:
    """Authors with ``least_audience`` likers or more are compared.

    Every pair that shares ``least_overlap`` of its joint audience is found.  Pairs are
    reported from ``reported_overlap`` on, lower by more than an estimate's error."""

    least_audience: int = 50
    least_overlap: float = 0.05
    reported_overlap: float = 0.04


@dataclass(frozen=True)
class SketchAccuracy:
    """Sketch sizes for approximate reports (log2 of the HLL register count, or of an audience summary's entries)."""

    distinct_likers_lg_k: int = 14
    daily_users_lg_k: int = 16
    quantile_accuracy: int = 10000
    score_summary_k: int = 2000
    audience_lg_k: int = 15
    heavy_share: float = 0.01
    quantiles: tuple[float, ...] = field(default=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9))
