"""Configurable thresholds and filter terms for the analyses."""

import json
from dataclasses import dataclass, fields
from typing import Self


@dataclass(frozen=True)
class Settings:
    """Analysis settings that can be overridden without changing job code.

    Attributes:
        missing_pct_limit: percentage of suppressed values above which an area and topic is flagged.
        min_period_records: a year and topic with fewer values is graded ``LOW_RECORDS``.
        strict_calendar: compare a year only with the previous calendar year, never across a gap.
        demographic_categories: stratification categories used in disparity analyses.
        mismatch_tolerance: allowed difference between a sum of subgroups and an overall value.
        average_overall: compare subgroups with the mean overall value instead of each one.
        risk_topics: topics that contain risk factors.
        risk_terms: substrings that identify risk questions; if empty, every question matches.
        condition_topics: topics that contain the diseases under study.
        min_state_pairs: minimum pairs a state needs for a risk and condition topic to be kept.
    """

    missing_pct_limit: float = 20.0
    min_period_records: int = 1000
    strict_calendar: bool = False
    demographic_categories: tuple[str, ...] = ("Race/Ethnicity", "Age", "Gender")
    mismatch_tolerance: float = 15.0
    average_overall: bool = False
    # Topics and question terms match the spelling used by the indicator publisher.
    risk_topics: tuple[str, ...] = (
        "Nutrition, Physical Activity, and Weight Status",
        "Physical Activity",
    )
    risk_terms: tuple[str, ...] = ("physical inactivity", "inactive")
    condition_topics: tuple[str, ...] = (
        "Diabetes",
        "Cardiovascular Disease",
        "Heart disease",
        "Obesity",
    )
    min_state_pairs: int = 30

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            expected_type = type(field.default)
            if not isinstance(
                value, (int, float) if expected_type is float else expected_type
            ):
                raise ValueError(
                    f"{field.name} must be like {field.default!r}, not {value!r}"
                )
            if value == () and field.name != "risk_terms":
                raise ValueError(f"{field.name} must not be empty")

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Build settings from a JSON object of overrides, such as ``{"min_state_pairs": 50}``."""
        overrides = json.loads(text)
        field_names = [field.name for field in fields(cls)]
        if not isinstance(overrides, dict) or overrides.keys() - field_names:
            raise ValueError(
                f"settings are a JSON object with any of {', '.join(field_names)}"
            )
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )


DEFAULTS = Settings()
