"""Model presets: tree-ensemble settings of the base, meta and classifier models.

All boosters use learning rate 0.05 and seed 42. Rounds map to ``maxIter``,
depth to ``maxDepth``, row sampling to ``subsamplingRate``, column sampling
to ``featureSubsetStrategy`` and the minimum leaf size to
``minInstancesPerNode``. These are MLlib models of the same families, not
replicas of other libraries' learners.
"""

from __future__ import annotations

from dataclasses import dataclass

SEED = 42
LEARNING_RATE = 0.05


@dataclass(frozen=True)
class BoostPreset:
    name: str
    rounds: int = 500
    depth: int = 5
    row_sample: float = 1.0
    column_sample: str = "all"
    min_leaf: int = 1
    patience: int | None = 50
    learning_rate: float = LEARNING_RATE
    seed: int = SEED
    leaves: int | None = None  # most leaves of a tree
    penalty: float = 0.0  # added to the rows of a leaf, which shrinks its value
    own_rows: bool = False  # stop by part of the training rows, not by the held-out fold


@dataclass(frozen=True)
class ForestPreset:
    name: str
    trees: int = 200
    depth: int = 8
    column_sample: str = "all"
    seed: int = SEED


# Base regressors (level one).
GBT_BASE = BoostPreset("gbt", rounds=500, depth=5, row_sample=0.8, column_sample="0.8", patience=50)
FOREST_BASE = ForestPreset("forest", trees=200, depth=8, column_sample="all")

BASE_MODELS = {p.name: p for p in (GBT_BASE, FOREST_BASE)}
DEFAULT_BASE_MODELS = ("gbt", "forest")

# Boosters to choose from, as regressors or classifiers; all stop after 50 rounds without gain.
BOOSTERS = (
    BoostPreset("boosted_sampled", rounds=500, depth=5, row_sample=0.8, column_sample="0.8"),
    BoostPreset("boosted_leaves", rounds=500, depth=6, leaves=20, min_leaf=30),
    BoostPreset("boosted_penalised", rounds=1000, depth=6, penalty=5.0),
    BoostPreset("boosted_plain", rounds=500, depth=6, own_rows=True),
)

#: Classifiers of these presets weigh every class alike.
BALANCED_BOOSTERS = ("boosted_leaves",)

# Meta learners (level two) besides the linear ones. A depth of 3 gives at most 8 leaves, so a limit of 10
# needs no setting.
META_PRESETS = {
    p.name: p
    for p in (
        ForestPreset("forest", trees=100, depth=5),
        BoostPreset("boosted_sampled", rounds=100, depth=3, row_sample=0.8, column_sample="0.8", patience=None),
        BoostPreset("boosted_leaves", rounds=100, depth=3, patience=None),
        BoostPreset("boosted_deep", rounds=200, depth=4, patience=None),
        BoostPreset("boosted_penalised", rounds=100, depth=3, penalty=1.0, patience=None),
    )
}

# Classifiers.
GBT_CLASSIFIER = BoostPreset("gbt_classifier", rounds=500, depth=5, row_sample=0.8, column_sample="0.8")
FOREST_CLASSIFIER = ForestPreset("forest_classifier", trees=200, depth=8, column_sample="sqrt")

