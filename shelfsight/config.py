"""Parameters shared by the curation jobs."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class AuditConfig:
    """Business parameters of the curation rules.

    The defaults are the values the curated tables are defined with; jobs take
    a config so that a deployment can change them without touching code.
    """

    # Role code of a pre-sales rep in ``users.role``.
    rep_role: int = 2
    # Local time is UTC minus this many hours, with no daylight-saving rule.
    utc_offset_hours: int = 6
    # Question texts containing any of these (lower-cased) substrings are
    # about display fixtures (doors, rack, lanes, gondola) and get no
    # automatic answer.
    excluded_keywords: tuple[str, ...] = ("puertas", "rack", "carriles", "gondola")
    # Package presentation labels: the first keyword found in the lower-cased
    # question text decides the label.
    presentation_rules: tuple[tuple[str, str], ...] = (
        ("familiar", "Familiares"),
        ("personal", "Personales"),
    )
    # Presentation used for products whose question has no label.
    default_presentation: str = "Mixto"
    # Question type whose automatic answer stands when the rep gave no dated answer.
    auto_answer_type: str = "Number"
    # Source tags of a reconciled answer.
    auto_source: str = "auto"
    user_source: str = "user"
    # Shelf rows: a box opens a new row when its vertical centre lies more than
    # max(row_factor * median box height, row_floor) below the previous box.
    row_factor: float = 0.6
    row_floor: float = 10.0
    # Prefix of shelf row labels (r0, r1, ...).
    row_prefix: str = "r"
    # Visits longer than this many minutes are reported as anomalies.
    max_visit_minutes: float = 480.0
    # A rep's work session breaks when consecutive visit starts are further apart.
    session_gap_minutes: float = 90.0
    # Stores with the same name within this distance are the same shop.
    same_shop_km: float = 0.1
    # No rep gets from store to store faster than this.
    max_travel_kmh: float = 120.0
    # Curated table names written by the full refresh, in write order.
    curated_tables: tuple[str, ...] = field(
        default=("visits", "users", "questions", "products", "images", "recognitions", "responses")
    )


DEFAULT_CONFIG = AuditConfig()
