"""Lookup tables and a model that are fitted on historical data, saved, and applied to new rows.

Each output row depends only on its input row, so batch and streaming results are identical.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickloom.functions.labels import is_labelled
from clickloom.models.learners import BoostedModel, Boosting
from clickloom.models.vectors import FeatureSet
from clickloom.operators.categories import (
    CATEGORY,
    COLUMN,
    attach_categories,
    group_by_categories,
)
from clickloom.operators.cleaning import fill_missing
from clickloom.operators.encoding import CODE, fit_lexical
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.operators.ordering import add_row_numbers
from clickloom.operators.rates import smoothed_rates
from clickloom.plans.base_table import base_table
from clickloom.plans.features import BASE_FEATURES
from clickloom.plans.scoring import SCORE, training_vectors
from clickloom.schema import ID, INDUSTRY, LABEL
from clickloom.session import map_concurrently
from clickloom.sources.folders import SETTINGS_FILE, Folder

# The serving model has no validation set for early stopping, so it trains exactly this many trees.
SERVING_TREES = Boosting(depth=5, round_limit=300)

# The scorer encodes string categories with a lookup table. Numeric categories are used as is.
TEXT_CATEGORIES = (
    "advert_name",
    INDUSTRY,
    "f_channel",
    "inner_slot_id",
    "osv",
    "make",
    "model",
)
NUMERIC_CATEGORIES = (
    "adid",
    "advert_id",
    "orderid",
    "campaign_id",
    "creative_id",
    "creative_type",
    "creative_tp_dnf",
    "app_cate_id",
    "app_id",
    "city",
    "province",
    "carrier",
    "nnt",
    "devtype",
    "os",
)


@dataclass(frozen=True)
class Enricher:
    """Adds ``model_code``, ``adid_count_num`` and ``slot_rate`` from historical lookup tables.

    Unseen values get a count of 0 and a null code or rate.
    """

    lookups: Sequence[Lookup]

    KEYS = ("model", "adid", "inner_slot_id")

    @classmethod
    def fit(cls, history_df: DataFrame, folder: Folder) -> None:
        """Save one lookup table per key in ``folder``."""
        folder.claim(history_df)
        filled_df = fill_missing(history_df)
        builders = {
            "model": lambda: fit_lexical(filled_df, ["model"])
            .drop(COLUMN)
            .toDF("model", "model_code"),
            "adid": lambda: filled_df.groupBy("adid")
            .count()
            .toDF("adid", "adid_count_num"),
            "inner_slot_id": lambda: smoothed_rates(
                filled_df, "inner_slot_id", LABEL
            ).selectExpr("inner_slot_id", "smoothed_rate AS slot_rate"),
        }
        map_concurrently(
            folder.spark, lambda key: folder.save(key, builders[key]), cls.KEYS
        )

    @classmethod
    def load(cls, folder: Folder) -> Enricher:
        return cls([Lookup.from_stored(folder.read(key), [key]) for key in cls.KEYS])

    def __call__(self, log_df: DataFrame) -> DataFrame:
        filled_df = fill_missing(log_df.select(ID, *self.KEYS))
        return (
            attach_lookups(filled_df, *self.lookups)
            .fillna(0, subset=["adid_count_num"])
            .drop(*self.KEYS)
        )


@dataclass(frozen=True)
class Scorer:
    """Scores rows from their numeric features and the codes and counts of string categories."""

    categories: DataFrame
    model: BoostedModel
    zone: str

    @staticmethod
    def fit(
        history_df: DataFrame,
        folder: Folder,
        learner: Boosting = SERVING_TREES,
        zone: str = "UTC",
    ) -> None:
        """Fit the ``categories`` and ``model``, and save them in ``folder`` with the time zone."""
        folder.claim(history_df, learner=learner, zone=zone)

        def build_category_lookup() -> DataFrame:
            counts = group_by_categories(
                base_table(history_df), TEXT_CATEGORIES
            ).count()
            return add_row_numbers(counts, [CATEGORY], CODE, within=COLUMN).rows

        def train_and_save(staging: Folder) -> None:
            with training_vectors(
                _build_serving_features(labelled_df, categories, zone), learner.bins
            ) as vectors:
                learner.fit(vectors, LABEL).save(staging.path)

        labelled_df = history_df.filter(is_labelled(LABEL))
        categories = folder.table("categories", build_category_lookup)
        folder.publish("model", train_and_save)

    @classmethod
    def load(cls, folder: Folder) -> Scorer:
        model = BoostedModel.load((folder / "model").path)
        return cls(
            folder.read("categories"), model, folder.read_json(SETTINGS_FILE)["zone"]
        )

    def __call__(self, log_df: DataFrame) -> DataFrame:
        vectors = _build_serving_features(log_df, self.categories, self.zone).vectors()
        return self.model.score(vectors, SCORE).select(ID, LABEL, SCORE)


def _build_serving_features(
    log_df: DataFrame, categories: DataFrame, zone: str
) -> FeatureSet:
    input_columns = (*BASE_FEATURES, *NUMERIC_CATEGORIES, *TEXT_CATEGORIES)
    base_df = base_table(log_df, zone).selectExpr(ID, LABEL, *input_columns)
    output_templates = {CODE: "{}_code", "count": "{}_count"}
    encoded_df = attach_categories(
        base_df, categories, TEXT_CATEGORIES, output_templates
    ).drop(*TEXT_CATEGORIES)
    return FeatureSet(encoded_df, encoded_df.drop(ID, LABEL).columns)
