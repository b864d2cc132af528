"""Versioned releases of the entire gold layer, published atomically."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalmart.concurrency import run_concurrently
from vitalmart.functions.columns import union_all
from vitalmart.operators.differences import summarize_table_changes
from vitalmart.plans.gold_build import get_output_folder, publish
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.sources.files import Folder
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.schemas import GOLD_INPUT_COLUMNS
from vitalmart.sources.scratch import materialize, scratch_scope

_PUBLISHED_MARKER_PREFIX = "_published-"


@dataclass(frozen=True)
class ReleaseStore:
    """Gold layer releases stored at ``<path>/release=<n>``, immutable once published.

    A release is committed by writing a marker file with its version to ``path`` after its last
    table is saved. The highest committed version is the current release.
    """

    spark: SparkSession
    path: str

    def numbers(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        markers = Folder(self.spark, self.path).names(f"{_PUBLISHED_MARKER_PREFIX}*")
        return sorted(
            int(marker.removeprefix(_PUBLISHED_MARKER_PREFIX)) for marker in markers
        )

    def open(self, version: int | None = None) -> GoldFolder:
        """Open a published release, defaulting to the current one."""
        published = self.numbers()
        if not published or version not in (None, *published):
            raise LookupError(
                f"{self.path} has no such release; published are {published}"
            )
        return self._folder(version or published[-1])

    def publish(self, observations: DataFrame, settings: Settings = DEFAULTS) -> int:
        """Build the next release, make it current and return its version number.

        Partial output from an incomplete attempt at that version is overwritten.
        """
        version = max(self.numbers(), default=0) + 1
        with scratch_scope():
            publish(
                materialize(observations.select(GOLD_INPUT_COLUMNS)),
                self._folder(version),
                settings,
            )
        Folder(self.spark, self.path).touch(f"{_PUBLISHED_MARKER_PREFIX}{version}")
        return version

    def compare(self, old_version: int, new_version: int) -> DataFrame:
        """Compare two releases, counting total, added and removed rows per table and report."""
        releases = self.open(old_version), self.open(new_version)

        def diff_table(name: str) -> DataFrame:
            snapshots = (
                get_output_folder(name, release).read(name) for release in releases
            )
            return summarize_table_changes(*snapshots).select(
                lit(name).alias("TableName"), "*"
            )

        names = [*releases[1].names(), *releases[1].reports().names()]
        return union_all(
            run_concurrently(self.spark, [partial(diff_table, name) for name in names])
        )

    def _folder(self, version: int) -> GoldFolder:
        return GoldFolder(self.spark, f"{self.path}/release={version}")
