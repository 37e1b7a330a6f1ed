"""Model features: the state learned from training rows and the Spark ML stages that apply it.

State, learned from moments and value counts of the training rows:

* numeric features - exact median (fill value), then mean and population standard deviation of the
  filled column (scale = std, or 1 when the std is 0); a column with no value is left out;
* category features - most frequent value (fill value, ties to the smallest) and the sorted list of
  distinct levels, one indicator each, none dropped.

The filled column's moments are derived exactly from the observed values' moments and the fill
value (parallel-variance combination), so no second pass over the rows is needed.

The state is frozen into stock Spark ML stages (``SQLTransformer`` with literal statistics,
``StringIndexerModel`` built from the level lists, ``OneHotEncoder`` and ``VectorAssembler``), so a
fitted pipeline saves, loads and scores batches and streams like any other ``PipelineModel``.
An unseen level (including ``''`` and case variants) encodes as all zeros in its block.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.columns import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from tabprice.operators.counts import NAME, column_medians, quantiles, value_counts
from tabprice.operators.stats import numbers, one_row

FEATURES_COL = "features"
# Category levels are prefixed inside the pipeline: the indexer's metadata rejects an empty label,
# and a common prefix keeps the sort order.
LEVEL_PREFIX = "#"


@dataclass
class FeatureState:
    """Fill values, scaling and level dictionaries learned from one set of training rows."""

    numeric: list[str] = field(default_factory=list)  # kept numeric columns, model order
    medians: dict = field(default_factory=dict)
    numeric_missing: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    categories: list[str] = field(default_factory=list)  # kept category columns, model order
    modes: dict = field(default_factory=dict)
    category_missing: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)  # column -> sorted levels
    n_rows: int = 0
    label_mean: float | None = None
    label_std_pop: float | None = None
    label_std_sample: float | None = None

    def scale(self, c: str) -> float:
        s = self.stds[c]
        return s if s and s > 0 else 1.0

    def layout(self) -> list[tuple[int, str, str | None]]:
        """``(slot, column_name, level)`` for every slot of the assembled vector."""
        slots = [(i, c, None) for i, c in enumerate(self.numeric)]
        for c in self.categories:
            for level in self.levels[c]:
                slots.append((len(slots), c, level))
        return slots

    def learn_levels(self, categories: list[str], counts: list) -> None:
        """Take modes and sorted levels from rows with ``column_name, value, n`` (a level may come in parts)."""
        totals: dict[str, dict[str, int]] = {c: {} for c in categories}
        for r in counts:
            levels = totals[r["column_name"]]
            levels[r["value"]] = levels.get(r["value"], 0) + int(r["n"])
        for c, levels in totals.items():
            observed = sum(levels.values())
            self.category_missing[c] = self.n_rows - observed
            if observed:
                self.categories.append(c)
                self.levels[c] = sorted(levels, key=lambda level: level.encode("utf-8"))
                self.modes[c] = max(self.levels[c], key=levels.get)  # the first of equally frequent ones

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    @staticmethod
    def from_json(text: str) -> "FeatureState":
        return FeatureState(**json.loads(text))


def fit_feature_state(
    df: DataFrame, numeric=NUMERIC_FEATURES, categories=CATEGORY_FEATURES, label: str | None = LABEL
) -> FeatureState:
    """Learn the feature state from ``df``: moments, exact medians and the level dictionaries with their counts."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"avg{i}"), F.var_pop(x).alias(f"var{i}")]
    if label:
        y = F.col(label).cast("double")
        aggs += [F.avg(y).alias("_ymean"), F.stddev_pop(y).alias("_ystd"), F.stddev_samp(y).alias("_ystds")]
    row = one_row(df.agg(*aggs))
    n = int(row["_n"])
    state = FeatureState(n_rows=n)
    medians = column_medians(df, numeric)
    for i, c in enumerate(numeric):
        med, n_obs = medians.get(c, (None, 0))
        state.numeric_missing[c] = n - n_obs
        if n_obs == 0:
            continue
        mean_o, var_o = float(row[f"avg{i}"]), float(row[f"var{i}"])
        n_fill = n - n_obs
        mean = (n_obs * mean_o + n_fill * med) / n
        m2 = var_o * n_obs + (n_obs * n_fill / n) * (mean_o - med) ** 2
        state.numeric.append(c)
        state.medians[c] = med
        state.means[c] = mean
        state.stds[c] = math.sqrt(max(m2 / n, 0.0))
    state.learn_levels(categories, value_counts(df, categories).collect() if categories else [])
    if label:
        state.label_mean = row["_ymean"]
        state.label_std_pop = row["_ystd"]
        state.label_std_sample = row["_ystds"]
    return state


def _double_literal(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _string_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted(c: str) -> str:
    return f"`{c}`"


def num_col(c: str) -> str:
    return f"_num_{c}"


def cat_col(c: str) -> str:
    return f"_cat_{c}"


def idx_col(c: str) -> str:
    return f"_idx_{c}"


def ohe_col(c: str) -> str:
    return f"_ohe_{c}"


def preparation_sql(state: FeatureState) -> str:
    """SQL that fills and scales numbers and fills and prefixes categories, keeping every input column."""
    parts = ["*"]
    for c in state.numeric:
        filled = f"coalesce(CAST({_quoted(c)} AS DOUBLE), {_double_literal(state.medians[c])})"
        parts.append(
            f"({filled} - {_double_literal(state.means[c])}) / {_double_literal(state.scale(c))} AS {num_col(c)}"
        )
    for c in state.categories:
        filled = f"coalesce({_quoted(c)}, {_string_literal(state.modes[c])})"
        parts.append(f"concat({_string_literal(LEVEL_PREFIX)}, {filled}) AS {cat_col(c)}")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def feature_stages(spark: SparkSession, state: FeatureState) -> list:
    """Fitted Spark ML stages turning raw model columns into the ``features`` vector."""
    stages = [SQLTransformer(statement=preparation_sql(state))]
    if state.categories:
        stages.append(
            StringIndexerModel.from_arrays_of_labels(
                [[LEVEL_PREFIX + lv for lv in state.levels[c]] for c in state.categories],
                inputCols=[cat_col(c) for c in state.categories],
                outputCols=[idx_col(c) for c in state.categories],
                handleInvalid="keep",
            )
        )
        # Plain copies of the indices, without the indexer's attribute metadata, feed the encoder;
        # it then takes its block sizes from its own fit, below.
        copies = ", ".join(f"{idx_col(c)} + 0.0 AS {code_col(c)}" for c in state.categories)
        stages.append(SQLTransformer(statement=f"SELECT *, {copies} FROM __THIS__"))
        stages.append(_fit_encoder(spark, state))
    stages.append(
        VectorAssembler(
            inputCols=[num_col(c) for c in state.numeric] + [ohe_col(c) for c in state.categories],
            outputCol=FEATURES_COL,
        )
    )
    return stages


def code_col(c: str) -> str:
    return f"_code_{c}"


def _fit_encoder(spark: SparkSession, state: FeatureState):
    """One-hot encoder whose block for a column of ``k`` levels has ``k`` slots.

    The multi-column indexer gives every unseen value one shared code that may exceed a column's
    own size, so the encoder is fitted on codes ``0..k-1`` and keeps invalid codes in an extra last
    slot that ``dropLast`` removes: an unseen value sets nothing in its block. The fitting table has
    one row per code of the largest dictionary, never training rows.
    """
    sizes = [len(state.levels[c]) for c in state.categories]
    rows = [tuple(float(min(i, k - 1)) for k in sizes) for i in range(max(sizes))]
    codes = spark.createDataFrame(rows, ", ".join(f"{code_col(c)} double" for c in state.categories))
    return OneHotEncoder(
        inputCols=[code_col(c) for c in state.categories],
        outputCols=[ohe_col(c) for c in state.categories],
        dropLast=True,
        handleInvalid="keep",
    ).fit(codes)


def feature_pipeline(spark: SparkSession, state: FeatureState) -> PipelineModel:
    return PipelineModel(feature_stages(spark, state))


def fit_fold_states(
    folded: DataFrame, k: int, numeric=NUMERIC_FEATURES, categories=CATEGORY_FEATURES, label: str | None = LABEL, whole: bool = False
) -> list[FeatureState]:
    """The feature state of every fold's training rows (all folds but one), from two grouped passes.

    With ``whole`` one more state follows, that of all rows: the fold ``k`` which it leaves out has none.

    Equal to ``fit_feature_state`` on each ``fold != f`` subset, without reading the rows k times:

    * per (fold, column, value) counts of the numbers, added up for each fold's complement, give the
      exact medians;
    * per-fold counts, means and variances combine exactly into each complement's moments;
    * per (fold, column, level) counts of the categories, a dictionary-sized table, give each
      complement's mode and sorted levels.
    """
    counted = value_counts(numbers(folded, numeric, ["fold"]), numeric, ["fold"])
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1 + whole)), lambda t: t != F.col("fold"))
    without = counted.select(F.explode(others).alias("left_out"), NAME, "value", "n").groupBy("left_out", NAME, "value")
    medians = quantiles(without.agg(F.sum("n").alias("n")), ["left_out", NAME], [0.5]).collect()
    median_of = {(int(r["left_out"]), r[NAME]): float(r["q0"]) for r in medians}

    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"cnt{i}"), F.avg(x).alias(f"avg{i}"), F.var_pop(x).alias(f"var{i}")]
    if label:
        y = F.col(label).cast("double")
        aggs += [F.count(y).alias("_yn"), F.avg(y).alias("_ym"), F.var_pop(y).alias("_yv")]
    per_fold = {int(r["fold"]): r for r in folded.groupBy("fold").agg(*aggs).collect()}

    level_counts = value_counts(folded, categories, ["fold"]).collect()

    states = []
    for t in range(k + whole):
        rows = [per_fold[f] for f in per_fold if f != t]
        n = sum(int(r["_n"]) for r in rows)
        state = FeatureState(n_rows=n)
        for i, c in enumerate(numeric):
            n_obs, mean_o, var_o = _combine([(r[f"cnt{i}"], r[f"avg{i}"], r[f"var{i}"]) for r in rows])
            state.numeric_missing[c] = n - n_obs
            if n_obs == 0:
                continue
            med = median_of[(t, c)]
            n_fill = n - n_obs
            mean = (n_obs * mean_o + n_fill * med) / n
            m2 = var_o * n_obs + (n_obs * n_fill / n) * (mean_o - med) ** 2
            state.numeric.append(c)
            state.medians[c] = med
            state.means[c] = mean
            state.stds[c] = math.sqrt(max(m2 / n, 0.0))
        state.learn_levels(categories, [r for r in level_counts if r["fold"] != t])
        if label:
            n_y, mean_y, var_y = _combine([(r["_yn"], r["_ym"], r["_yv"]) for r in rows])
            state.label_mean = mean_y
            state.label_std_pop = math.sqrt(var_y) if n_y else None
            state.label_std_sample = math.sqrt(var_y * n_y / (n_y - 1)) if n_y > 1 else None
        states.append(state)
    return states


def _combine(parts: list[tuple]) -> tuple[int, float, float]:
    """Count, mean and population variance of a union from each part's count, mean and variance."""
    n, mean, m2 = 0, 0.0, 0.0
    for cnt, avg, var in parts:
        cnt = int(cnt or 0)
        if cnt == 0:
            continue
        avg, var = float(avg), float(var or 0.0)
        total = n + cnt
        delta = avg - mean
        m2 += var * cnt + delta * delta * n * cnt / total
        mean += delta * cnt / total
        n = total
    return n, mean, (m2 / n if n else 0.0)
