"""Shared job context: the training and serving datasets and a work directory."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import get_path_lock, locked_cached_property
from shelfrank.functions.weights import DecayRamp
from shelfrank.operators.events import (
    day_ends,
    split_by_target_day,
    filter_valid_events,
)
from shelfrank.operators.histories import interactions
from shelfrank.plans.settings import Settings
from shelfrank.sources import folders, schemas
from shelfrank.sources.datasets import Dataset
from shelfrank.sources.scratch import materialize, create_scratch_dir
from shelfrank.sources.tables import Table

_LINEAGE_MARKER = "_BUILT_FROM"


class StaleWorkspaceError(RuntimeError):
    """The work directory contains stages built from different training data or settings."""


class PreparedDataset(Dataset):
    """A dataset with derived views of its event log that are shared across jobs."""

    def __init__(
        self, spark: SparkSession, log_path: str, users_path: str, items_path: str
    ):
        super().__init__(spark, log_path, users_path, items_path)
        self._interactions: dict[int, DataFrame] = {}
        self._locks: dict[int, Lock] = {}

    @locked_cached_property
    def events(self) -> DataFrame:
        """The valid events in the log, with a ``day`` column."""
        return filter_valid_events(self.log)

    def read_events_from(self, events_df: DataFrame) -> None:
        """Use a stored table of validated events instead of the raw log."""
        self.events = events_df.select(*schemas.EVENTS_SCHEMA.names, "day")

    @locked_cached_property
    def day_ends(self) -> dict[int, int]:
        """The maximum ``ts`` of each day that has events."""
        return day_ends(self.events)

    @property
    def ramp(self) -> DecayRamp:
        """The time-decay ramp spanning the entire log."""
        return DecayRamp.over(self.day_ends)

    def history_end(self, target_day: int) -> int:
        """Return the maximum ``ts`` before ``target_day``, the reference time for recency."""
        return max(
            (end_ts for day, end_ts in self.day_ends.items() if day < target_day),
            default=0,
        )

    def history(self, target_day: int) -> DataFrame:
        """Return the events before ``target_day``."""
        return split_by_target_day(self.events, target_day)[0]

    def truth(self, target_day: int) -> DataFrame:
        """Return the ground-truth events on ``target_day``."""
        return split_by_target_day(self.events, target_day)[1]

    def interactions(self, target_day: int) -> DataFrame:
        """Return the history aggregated by user and item, materialized once per target day."""
        with self._locks.setdefault(target_day, Lock()):
            if target_day not in self._interactions:
                interactions_df = interactions(
                    self.history(target_day), self.ramp.points()
                )
                self._interactions[target_day] = materialize(interactions_df)
            return self._interactions[target_day]


class Workspace:
    """Access to the datasets in ``data_dir`` and the tables stored in ``work_dir``.

    A *stage* is an artifact derived from the training dataset, such as the index or a ranker. It
    is loaded from the work directory if present and built otherwise. Jobs that share a work
    directory therefore reuse stages, and an interrupted job resumes where it left off. Without
    ``work_dir``, a job gets a new scratch directory and builds every stage it needs.

    ``serving_dir`` overrides the directory that the serving dataset is read from.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        serving_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = work_dir or create_scratch_dir(spark)
        self.settings = Settings.of_folder(spark, self.root)
        self.training = PreparedDataset.open(spark, data_dir, "training")
        self.serving = PreparedDataset.open(spark, serving_dir or data_dir, "serving")
        self._is_claimed = work_dir is None

    def table(self, name: str, **layout) -> Table:
        """Return the stored table ``name``; see :class:`Table` for the layout options."""
        return Table(self.spark, f"{self.root}/{name}", **layout)

    def stage(
        self, name: str, build_fn: Callable[[], DataFrame], **layout
    ) -> DataFrame:
        """Read a stage's table, calling ``build_fn`` only if it does not exist yet."""
        return self._finished(
            name, lambda table: table.replace(build_fn()), layout
        ).read()

    def stage_files(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return the directory of a non-tabular stage, calling ``write_fn`` if it is missing."""
        return self._finished(
            name, lambda table: table.replace_files(write_fn), {}
        ).location()

    def _finished(
        self, name: str, populate_fn: Callable[[Table], Table], layout: dict
    ) -> Table:
        self._claim()
        with get_path_lock(f"{self.root}/{name}"):
            table = self.table(name, **layout)
            return table if table.exists() else populate_fn(table)

    def _claim(self) -> None:
        """Record or validate lineage: the settings and, unless serving only, the training data."""
        with get_path_lock(f"{self.root}/{_LINEAGE_MARKER}"):
            if self._is_claimed:
                return
            lineage = {
                "settings": repr(self.settings),
                "training_data": self.training.fingerprint(),
            }
            for name, value in lineage.items():
                path = f"{self.root}/{_LINEAGE_MARKER}/{name}"
                if value and not folders.exists(self.spark, path):
                    folders.write_text(self.spark, path, value)
                elif value and folders.read_text(self.spark, path) != value:
                    raise StaleWorkspaceError(
                        f"{self.root} was built from other {name}"
                    )
            self._is_claimed = True
