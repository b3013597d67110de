"""Settings shared by all stages in a work directory."""

import json
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from shelfrank.operators.cooccurrence import MIN_SUPPORT
from shelfrank.operators.index import MAX_NEIGHBORS
from shelfrank.operators.rankers import MAIN_BOOSTING_PARAMS, BoostingConfig
from shelfrank.operators.user_features import RECENT_DAYS
from shelfrank.sources import folders

SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class Settings:
    """Pipeline hyperparameters. Use ``index_setting_sweep`` and ``tune_ranker`` to tune them."""

    min_support: float = MIN_SUPPORT
    neighbor_cap: int = MAX_NEIGHBORS
    recent_days: tuple[int, int] = RECENT_DAYS
    depth: int = MAIN_BOOSTING_PARAMS.depth
    rounds: int = MAIN_BOOSTING_PARAMS.rounds

    @classmethod
    def of_folder(cls, spark: SparkSession, work_dir: str) -> "Settings":
        """The defaults, overridden by the folder's ``settings.json`` if it has one."""
        path = f"{work_dir}/{SETTINGS_FILE}"
        overrides = (
            json.loads(folders.read_text(spark, path))
            if folders.exists(spark, path)
            else {}
        )
        settings = cls(**overrides)
        return replace(settings, recent_days=tuple(settings.recent_days))

    @property
    def boosting(self) -> BoostingConfig:
        """The boosting configuration used to train the main ranker."""
        return replace(MAIN_BOOSTING_PARAMS, depth=self.depth, rounds=self.rounds)
