"""Trees while they grow, and their way into an MLlib model, which scores and saves them."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

import pyarrow as pa
from pyspark.ml.util import MLReadable
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.models.binning import Bins, Question
from clickloom.models.histograms import RESIDUAL_STEPS, Offer
from clickloom.models.vectors import FEATURES
from clickloom.sources.folders import Folder
from clickloom.sources.scratch import passing_scratch

Ensemble = TypeVar("Ensemble", bound=MLReadable)

SHARED_PARAMETERS = {"featuresCol": FEATURES, "impurity": "variance"}
TREES_SCHEMA = "treeID int, metadata string, weights double"
NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


@dataclass(frozen=True)
class Tree:
    """Per node its ``sums`` of rows and residuals, and per split its question and gain.

    The root is node 1, and node n leads to 2n and 2n + 1. As in MLlib, a tree predicts ``scale``
    times the residual. In boosting, ``weight`` times that is half of what it adds to the log-odds.
    """

    scale: int
    weight: float
    sums: dict[int, tuple[int, int]]
    questions: dict[int, Question] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    @classmethod
    def stump(cls, number: int, rate: float, rows: int, residuals: int) -> Tree:
        return cls(*((4, rate) if number else (2, 1.0)), {1: (rows, residuals)})

    def split(self, node: int, offer: Offer) -> tuple[int, int]:
        rows, residuals = self.sums[node]
        self.questions[node], self.gains[node] = offer.question, offer.gain
        self.sums[2 * node] = offer.rows, offer.residuals
        self.sums[2 * node + 1] = rows - offer.rows, residuals - offer.residuals
        return 2 * node, 2 * node + 1

    def prediction(self, node: int) -> float:
        rows, residuals = self.sums[node]
        return self.scale * residuals / RESIDUAL_STEPS / max(rows, 1)

    def steps(self) -> dict[int, float]:
        """What each leaf adds to the log-odds."""
        leaves = self.sums.keys() - self.questions.keys()
        return {leaf: 2 * self.weight * self.prediction(leaf) for leaf in leaves}


def to_mllib_model(
    spark: SparkSession,
    ensemble: type[Ensemble],
    trees: Sequence[Tree],
    bins: Bins,
    **own: object,
) -> Ensemble:
    """Write the tables of a saved model with its ``own`` parameters, and let MLlib load them."""

    def metadata(kind: str, settings: dict[str, object], **details: int) -> str:
        params = {"paramMap": settings, "defaultParamMap": SHARED_PARAMETERS}
        origin = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "clickloom_trees",
        }
        return json.dumps(
            {"class": f"org.apache.spark.ml.{kind}", **origin, **params, **details}
        )

    def write(rows: list[tuple], ddl: str, folder: Folder) -> None:
        schema = StructType.fromDDL(ddl)
        table = pa.table(list(map(list, zip(*rows))), schema=to_arrow_schema(schema))
        spark.createDataFrame(table, schema).write.parquet(folder.path)

    sizes = {"numFeatures": len(bins.layout.zero_bins), "numTrees": len(trees)}
    whole = metadata(
        f"{ensemble.__module__.rpartition('.')[2]}.{ensemble.__name__}", own, **sizes
    )
    member = metadata("regression.DecisionTreeRegressionModel", {})
    weights = [
        (number, member, float(tree.weight)) for number, tree in enumerate(trees)
    ]
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _iter_node_data(tree, bins)
    ]
    with passing_scratch(spark):
        folder = Folder.scratch(spark)
        (folder / "metadata").file("part-00000", whole.encode())
        write(weights, TREES_SCHEMA, folder / "treesMetadata")
        write(nodes, NODES_SCHEMA, folder / "data")
        return ensemble.load(folder.path)


def _iter_node_data(tree: Tree, bins: Bins) -> Iterator[tuple]:
    """A tree's ``nodeData``. Squared residuals are never summed, so impurities are unknown."""
    # A node's binary digits spell its path, so their text order puts it before its branches.
    ids = {node: place for place, node in enumerate(sorted(tree.sums, key=bin))}
    for node, place in ids.items():
        rows = tree.sums[node][0]
        value = tree.prediction(node)
        own = place, value, math.nan, [float(rows), rows * value, math.nan], rows
        if question := tree.questions.get(node):
            gain = tree.gains[node] * (tree.scale / RESIDUAL_STEPS) ** 2 / rows
            split = question.position, [bins.threshold(question)], -1
            yield *own, gain, ids[2 * node], ids[2 * node + 1], split
        else:
            yield *own, -1.0, -1, -1, (-1, [], -1)
