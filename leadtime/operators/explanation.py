"""Why the forest predicts what it does: each input's share of a prediction.

On its way from a tree's root to a leaf, an order's expected hours change at every split. The change
is credited to the split's input, so the credits and the root's value add up to the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.operators.dataset import MODEL_INPUTS
from leadtime.operators.model import score


@dataclass(frozen=True)
class Tree:
    """A tree's nodes by number; leaves have no children (-1)."""

    value: np.ndarray
    split_input: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def credit(self, inputs: np.ndarray, effects: np.ndarray) -> None:
        """Add to ``effects`` (order, input) what each input changes on the orders' ways down."""
        node, moving = np.zeros(len(inputs), int), np.arange(len(inputs))
        while len(moving := moving[self.left[node[moving]] >= 0]):
            at = node[moving]
            given = self.split_input[at]
            below = np.where(inputs[moving, given] <= self.threshold[at], self.left[at], self.right[at])
            effects[moving, given] += self.value[below] - self.value[at]
            node[moving] = below


def saved_trees(model: PipelineModel, path: str, df: DataFrame) -> list[Tree]:
    """The trees of the forest saved at ``path``, which ``model`` was loaded from.

    Their number and depth are settings of the forest, so they are small whatever the size of the data.
    """
    nodes = df.sparkSession.read.parquet(f"{path}/stages/*_{model.stages[-1].uid}/data").select("treeID", "nodeData.*")
    nodes = nodes.select(
        "treeID", "id", "prediction", "leftChild", "rightChild", "split.featureIndex",
        F.coalesce(F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)), F.lit(0.0)).alias("threshold"),
    ).toPandas()
    columns = ["prediction", "featureIndex", "threshold", "leftChild", "rightChild"]
    return [Tree(*(own.sort_values("id")[c].to_numpy() for c in columns)) for _, own in nodes.groupby("treeID")]


def split_thresholds(trees: list[Tree]) -> list[np.ndarray]:
    """For each input, the thresholds at which any tree splits, in order."""
    split = [(tree.split_input[tree.left >= 0], tree.threshold[tree.left >= 0]) for tree in trees]
    inputs, thresholds = (np.concatenate(parts) for parts in zip(*split))
    return [np.unique(thresholds[inputs == i]) for i in range(len(MODEL_INPUTS))]


def input_effects(trees: list[Tree], thresholds: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """What each input adds to the mean of the trees, for every row of ``inputs``.

    Rows between the same thresholds go the same way in every tree, so one of them walks for all.
    """
    between = np.column_stack([np.searchsorted(cuts, inputs[:, i]) for i, cuts in enumerate(thresholds)])
    _, first, same_way = np.unique(between, axis=0, return_index=True, return_inverse=True)
    walkers = inputs[first]
    effects = np.zeros(walkers.shape)
    for tree in trees:
        tree.credit(walkers, effects)
    return (effects / len(trees))[same_way.ravel()]


def explain_predictions(model: PipelineModel, path: str, rows: DataFrame) -> DataFrame:
    """Base hours, the effect of every input, and the prediction, for each order of ``rows``."""
    trees = saved_trees(model, path, rows)
    sent = rows.sparkSession.sparkContext.broadcast((trees, split_thresholds(trees)))
    names = [c.replace("feat_", "effect_", 1) for c in MODEL_INPUTS]

    @F.pandas_udf(", ".join(f"{c} double" for c in names))
    def effects(inputs: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(input_effects(*sent.value, inputs.to_numpy(float)), columns=names)

    base = float(np.mean([tree.value[0] for tree in trees]))
    scored = score(model, rows.select("order_id", *MODEL_INPUTS)).withColumn("_effects", effects(F.struct(*MODEL_INPUTS)))
    return scored.select("order_id", F.lit(base).alias("base_hours"), "_effects.*", "predictions")
