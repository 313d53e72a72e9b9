"""Binary Naive Bayes over mixed numeric and categorical columns.

Numeric features get a class-conditional Gaussian (maximum-likelihood mean
and population variance), string features a class-conditional frequency
table without smoothing, and the classes a prior. The fitted model is one
long table ``(feature, kind, label, level, n, mean, variance, prob)`` with
``kind`` in ``prior``, ``gaussian``, ``category``; it can be written and read
back at full precision.

Fitting is aggregation only (partial aggregates, one small shuffle). The
model is small: two rows per numeric feature plus one per categorical level
and class. Its size is checked before it reaches the driver; scoring then
inlines it into one projection (literals and literal maps), so scoring runs
inside whole-stage code generation with no join and no shuffle.

Scoring works in log space: a Gaussian log density stays finite where the
density underflows, variances are floored (default 1e-9), zero frequencies
are floored (default 1e-9), a null or NaN feature adds nothing and a level
unseen in both classes adds nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import (gaussian_log_density, nan_to_null,
                                         threshold_label)
from cohortlab.operators.stats import moments

MODEL_COLUMNS = ["feature", "kind", "label", "level", "n", "mean", "variance", "prob"]
MAX_MODEL_ROWS = 200_000


def class_priors(df: DataFrame, label: str) -> DataFrame:
    """``(label, n, prior)``: share of each class among labelled rows."""
    counts = (df.filter(F.col(label).isNotNull())
              .groupBy(F.col(label).cast("string").alias("label"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = Window.partitionBy()
    return counts.select("label", "n",
                         (F.col("n") / F.sum("n").over(total)).alias("prior"))


def class_gaussian_stats(df: DataFrame, label: str,
                         numeric: Sequence[str]) -> DataFrame:
    """``(feature, label, n, mean, variance)`` per numeric feature and class."""
    labelled = df.filter(F.col(label).isNotNull()).withColumn(
        "_label", F.col(label).cast("string"))
    return (moments(labelled, numeric, by=["_label"], name_col="feature")
            .select("feature", F.col("_label").alias("label"), "n", "mean",
                    "variance"))


def class_category_freq(df: DataFrame, label: str,
                        categorical: Sequence[str]) -> DataFrame:
    """``(feature, label, level, n, prob)``: level count over the non-null
    values of the feature in the class. Levels are compared as stored.

    The unpivot is a narrow ``inline``; the count is a partial aggregation, so
    a level holding a third of all rows is combined on the map side.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("feature"),
                               F.col(c).cast("string").alias("level"))
                      for c in categorical])
    counts = (df.filter(F.col(label).isNotNull())
              .select(F.col(label).cast("string").alias("label"), F.inline(cells))
              .filter(F.col("level").isNotNull())
              .groupBy("feature", "label", "level")
              .agg(F.count(F.lit(1)).alias("n")))
    per_class = Window.partitionBy("feature", "label")
    return counts.withColumn("prob", F.col("n") / F.sum("n").over(per_class))


def model_cells(df: DataFrame, label: str, numeric: Sequence[str],
                categorical: Sequence[str], keep: Sequence[str] = (),
                count_unlabelled: bool = False) -> DataFrame:
    """``(*keep, label, kind, feature, level, x)``: per labelled row one prior
    cell, one cell per numeric feature (value in ``x``, NaN as null) and one
    per non-null categorical level. A narrow ``inline``.

    With ``count_unlabelled`` every row, labelled or not, also gives one cell
    of kind ``rows`` (its label as stored), so the same aggregation counts the
    rows of each ``keep`` group."""
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    cells = [F.struct(F.lit("prior").alias("kind"), none_s.alias("feature"),
                      none_s.alias("level"), none_d.alias("x"))]
    cells += [F.struct(F.lit("gaussian").alias("kind"), F.lit(f).alias("feature"),
                       none_s.alias("level"), nan_to_null(f).alias("x")) for f in numeric]
    cells += [F.struct(F.lit("category").alias("kind"), F.lit(f).alias("feature"),
                       F.col(f).cast("string").alias("level"), none_d.alias("x"))
              for f in categorical]
    labelled = F.col("label").isNotNull()
    if count_unlabelled:
        cells.append(F.struct(F.lit("rows").alias("kind"), none_s.alias("feature"),
                              none_s.alias("level"), none_d.alias("x")))
        rows = df
        labelled = labelled | (F.col("kind") == "rows")
    else:
        rows = df.filter(F.col(label).isNotNull())
    return (rows.select(*keep, F.col(label).cast("string").alias("label"),
                        F.inline(F.array(*cells)))
            .filter(labelled & ((F.col("kind") != "category") | F.col("level").isNotNull())))


def fit(df: DataFrame, label: str, numeric: Sequence[str],
        categorical: Sequence[str]) -> DataFrame:
    """The model table of a Naive Bayes fit on the labelled rows of ``df``.

    Three partial aggregations, each over the columns it needs: the priors, one
    wide row per class with the moments of every numeric feature, and the level
    counts. Pass a stored table, since each of them scans ``df``.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    table = class_priors(df, label).select(
        text.alias("feature"), F.lit("prior").alias("kind"), "label", text.alias("level"), "n",
        number.alias("mean"), number.alias("variance"), F.col("prior").alias("prob"))
    if numeric:
        table = table.unionByName(class_gaussian_stats(df, label, numeric).select(
            "feature", F.lit("gaussian").alias("kind"), "label", text.alias("level"), "n", "mean",
            "variance", number.alias("prob")))
    if categorical:
        table = table.unionByName(class_category_freq(df, label, categorical).select(
            "feature", F.lit("category").alias("kind"), "label", "level", "n",
            number.alias("mean"), number.alias("variance"), "prob"))
    return table


def align_class_tables(freq: DataFrame, positive: str = "yes",
                       negative: str = "no") -> DataFrame:
    """``(feature, level, prob_<positive>, prob_<negative>)``: the two classes'
    frequencies side by side, 0 where a class never shows the level."""
    wide = (freq.groupBy("feature", "level")
            .pivot("label", [positive, negative]).agg(F.first("prob")))
    return wide.select(
        "feature", "level",
        F.coalesce(F.col(positive), F.lit(0.0)).alias(f"prob_{positive}"),
        F.coalesce(F.col(negative), F.lit(0.0)).alias(f"prob_{negative}"))


@dataclass(frozen=True)
class NaiveBayesModel:
    """A fitted model, held as parameters (never data rows).

    ``groups`` keys a family of models by the value of ``group_col`` (for
    example one model per held-out cohort); the plain model has the single
    group ``None``.
    """

    positive: str
    negative: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    # group -> label -> prior
    priors: dict = field(default_factory=dict)
    # group -> feature -> label -> (mean, variance)
    gaussians: dict = field(default_factory=dict)
    # group -> feature -> level -> label -> prob
    levels: dict = field(default_factory=dict)
    group_col: str | None = None

    @classmethod
    def from_table(cls, table: DataFrame, positive: str = "yes",
                   negative: str = "no", numeric: Sequence[str] | None = None,
                   categorical: Sequence[str] | None = None,
                   group_col: str | None = None,
                   max_rows: int = MAX_MODEL_ROWS) -> "NaiveBayesModel":
        """Load a model table (fitted now or read back from storage)."""
        rows = table.limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(
                f"model table has more than {max_rows} rows; a categorical "
                "feature with that many levels is not a category")
        return cls.from_rows(rows, positive, negative, numeric, categorical, group_col)

    @classmethod
    def from_rows(cls, rows: Iterable, positive: str = "yes", negative: str = "no",
                  numeric: Sequence[str] | None = None,
                  categorical: Sequence[str] | None = None,
                  group_col: str | None = None) -> "NaiveBayesModel":
        priors: dict = {}
        gaussians: dict = {}
        levels: dict = {}
        num_seen: list[str] = []
        cat_seen: list[str] = []
        for r in rows:
            d = r.asDict() if hasattr(r, "asDict") else dict(r)
            g = d.get(group_col) if group_col else None
            kind, feat, lab = d["kind"], d["feature"], d["label"]
            if kind == "prior":
                priors.setdefault(g, {})[lab] = d["prob"]
            elif kind == "gaussian":
                gaussians.setdefault(g, {}).setdefault(feat, {})[lab] = (
                    d["mean"], d["variance"])
                if feat not in num_seen:
                    num_seen.append(feat)
            elif kind == "category":
                levels.setdefault(g, {}).setdefault(feat, {}).setdefault(
                    d["level"], {})[lab] = d["prob"]
                if feat not in cat_seen:
                    cat_seen.append(feat)
            else:
                raise ValueError(f"unknown model row kind {kind}")
        for g, p in priors.items():
            if not p.get(positive) or not p.get(negative):
                raise ValueError(
                    f"model {g} needs both classes {positive!r} and {negative!r}"
                    f" with rows; it has {sorted(p)}")
        return cls(positive, negative,
                   tuple(numeric if numeric is not None else sorted(num_seen)),
                   tuple(categorical if categorical is not None else sorted(cat_seen)),
                   priors, gaussians, levels, group_col)

    # -- expressions -----------------------------------------------------
    def _groups(self) -> list:
        return list(self.priors)

    def _param(self, values: dict) -> Column:
        """A per-group constant: a literal, or a literal map looked up by the
        row's group value. ``values`` maps group -> float or None."""
        if self.group_col is None:
            v = values.get(None)
            return F.lit(None).cast("double") if v is None else F.lit(float(v))
        pairs = [x for g, v in values.items() if v is not None
                 for x in (F.lit(g), F.lit(float(v)))]
        if not pairs:
            return F.lit(None).cast("double")
        return F.try_element_at(F.create_map(*pairs), F.col(self.group_col))

    def _gauss_params(self, feature: str, var_floor: float):
        out = {}
        for lab in (self.positive, self.negative):
            means, variances = {}, {}
            for g in self._groups():
                mv = self.gaussians.get(g, {}).get(feature, {}).get(lab)
                if mv is None or mv[0] is None or mv[1] is None:
                    means[g], variances[g] = None, None
                else:
                    means[g], variances[g] = mv[0], max(mv[1], var_floor)
            out[lab] = (self._param(means), self._param(variances))
        return out

    def _level_logs(self, feature: str, prob_floor: float) -> tuple[Column, Column]:
        """ln p(level | class) for both classes; null for a level unseen in
        both classes (or a null level)."""
        value = F.col(feature).cast("string")
        logs = []
        for lab in (self.positive, self.negative):
            if self.group_col is None:
                table = self.levels.get(None, {}).get(feature, {})
                pairs = [x for lvl, probs in table.items()
                         for x in (F.lit(lvl),
                                   F.lit(math.log(max(probs.get(lab) or 0.0, prob_floor))))]
                if not pairs:
                    logs.append(F.lit(None).cast("double"))
                    continue
                logs.append(F.try_element_at(F.create_map(*pairs), value))
            else:
                outer = []
                for g in self._groups():
                    table = self.levels.get(g, {}).get(feature, {})
                    inner = [x for lvl, probs in table.items()
                             for x in (F.lit(lvl),
                                       F.lit(math.log(max(probs.get(lab) or 0.0,
                                                          prob_floor))))]
                    if inner:
                        outer += [F.lit(g), F.create_map(*inner)]
                if not outer:
                    logs.append(F.lit(None).cast("double"))
                    continue
                logs.append(F.try_element_at(
                    F.try_element_at(F.create_map(*outer), F.col(self.group_col)),
                    value))
        return logs[0], logs[1]

    def likelihood_terms(self, var_floor: float = 1e-9,
                         prob_floor: float = 1e-9) -> list[tuple[str, Column, Column]]:
        """(feature, ln p(x | positive), ln p(x | negative)) per feature; both
        are null where the feature adds nothing to the log-odds."""
        terms = []
        for f in self.numeric:
            x = nan_to_null(f)
            params = self._gauss_params(f, var_floor)
            logs = []
            for lab in (self.positive, self.negative):
                m, v = params[lab]
                logs.append(gaussian_log_density(x, m, v))
            known = logs[0].isNotNull() & logs[1].isNotNull()
            terms.append((f, F.when(known, logs[0]), F.when(known, logs[1])))
        for f in self.categorical:
            ly, ln = self._level_logs(f, prob_floor)
            known = ly.isNotNull() & ln.isNotNull()
            terms.append((f, F.when(known, ly), F.when(known, ln)))
        return terms

    def prior_log_ratio(self) -> Column:
        ratios = {g: math.log(p[self.positive] / p[self.negative])
                  for g, p in self.priors.items()}
        return self._param(ratios)

    def log_odds(self, var_floor: float = 1e-9, prob_floor: float = 1e-9) -> Column:
        """ln(P(pos)/P(neg)) + sum of the per-feature log-likelihood ratios."""
        total = self.prior_log_ratio()
        for _, ly, ln in self.likelihood_terms(var_floor, prob_floor):
            total = total + F.coalesce(ly - ln, F.lit(0.0))
        return total

    def transform(self, df: DataFrame, keep: Sequence[str] = ("id",),
                  var_floor: float = 1e-9, prob_floor: float = 1e-9) -> DataFrame:
        """``(*keep, log_odds, prediction)``: a projection, no shuffle."""
        z = self.log_odds(var_floor, prob_floor)
        return (df.select(*keep, z.alias("log_odds"))
                .withColumn("prediction",
                            threshold_label("log_odds", self.positive, self.negative)))

    def ablation(self, df: DataFrame, label: str) -> DataFrame:
        """``(left_out, test_rows, correct, accuracy, changed)``: the rows of
        ``df`` scored by the whole model (``none``) and without each feature.

        ``correct`` counts predictions equal to ``label`` (a null never is),
        ``changed`` those that differ from the whole model's. Each row's
        likelihood ratios are computed once and summed for every feature left
        out; one partial aggregation counts all of them.
        """
        terms = self.likelihood_terms()
        ratios = df.select(F.col(label).alias("_label"), self.prior_log_ratio().alias("_prior"),
                           F.array(*[F.coalesce(ly - ln, F.lit(0.0)) for _, ly, ln in terms])
                           .alias("_ratios"))

        def prediction(left_out: int | None) -> Column:
            total = F.col("_prior")
            for i in range(len(terms)):
                if i != left_out:
                    total = total + F.col("_ratios")[i]
            return total >= 0

        names = ["none", *(f for f, _, _ in terms)]
        predicted = ratios.select(
            (F.col("_label") == self.positive).alias("_yes"),
            (F.col("_label") == self.negative).alias("_no"),
            *[prediction(i - 1 if i else None).alias(f"_p{i}") for i in range(len(names))])
        counts = predicted.agg(F.count(F.lit(1)).alias("test_rows"), *[
            count for i in range(len(names)) for count in (
                F.count_if(F.when(F.col(f"_p{i}"), F.col("_yes")).otherwise(F.col("_no")))
                .alias(f"_correct{i}"),
                F.count_if(F.col(f"_p{i}") != F.col("_p0")).alias(f"_changed{i}"))])
        rows = F.array(*[F.struct(F.lit(name).alias("left_out"), F.col(f"_correct{i}").alias("correct"),
                                  F.col(f"_changed{i}").alias("changed"))
                         for i, name in enumerate(names)])
        return counts.select("test_rows", F.inline(rows)).select(
            "left_out", "test_rows", "correct",
            F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")).alias("accuracy"),
            "changed")

    def likelihood_lookup(self, df: DataFrame, key: str = "id",
                          var_floor: float = 1e-9,
                          prob_floor: float = 1e-9) -> DataFrame:
        """``(key, feature, log_<pos>, log_<neg>)`` for every usable feature
        value of every row (a narrow ``inline``)."""
        cells = F.array(*[F.struct(F.lit(f).alias("feature"), ly.alias("log_yes"),
                                   ln.alias("log_no"))
                          for f, ly, ln in self.likelihood_terms(var_floor, prob_floor)])
        return (df.select(key, F.inline(cells))
                .filter(F.col("log_yes").isNotNull())
                .withColumnRenamed("log_yes", f"log_{self.positive}")
                .withColumnRenamed("log_no", f"log_{self.negative}"))


def accuracy(scored: DataFrame, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """``(test_rows, correct, accuracy)``; a null label never matches and no
    rows give a null accuracy."""
    hit = F.coalesce(F.col(prediction) == F.col(label), F.lit(False))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum(F.when(hit, 1).otherwise(0)).cast("long").alias("correct"),
    ).select("test_rows",
             F.coalesce(F.col("correct"), F.lit(0)).cast("long").alias("correct"),
             F.when(F.col("test_rows") > 0,
                    F.col("correct") / F.col("test_rows")).alias("accuracy"))


def confusion_matrix(scored: DataFrame, positive: str = "yes", negative: str = "no",
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)``: rows counted by true and predicted label.

    The four cells of the two classes are always present (0 where empty).
    Other true labels, null included, appear only where rows carry them.
    The count is a partial aggregation; the four zero cells are a constant
    union, so no join and no cross product of data rows is needed.
    """
    counts = scored.select(F.col(label).cast("string").alias("label"),
                           F.col(prediction).cast("string").alias("prediction"),
                           F.lit(1).alias("_one"))
    spark = scored.sparkSession
    cells = spark.createDataFrame(
        [(t, p, 0) for t in (positive, negative) for p in (positive, negative)],
        "label string, prediction string, _one int")
    return (counts.unionByName(cells)
            .groupBy("label", "prediction")
            .agg(F.sum("_one").cast("long").alias("n")))
