"""A Spark data mart for yearly public-health indicators."""

from vitalmart.plans.gold_build import build_gold_layer, publish, resume_build
from vitalmart.settings import Settings
from vitalmart.sources.gold import GoldFolder

__all__ = ["GoldFolder", "Settings", "build_gold_layer", "publish", "resume_build"]
