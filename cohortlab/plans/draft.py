"""The draft-prospect tables: their roles, column groups and current rows.

* ``draft_normalized``: drafted players with features scaled to 0..1 (the
  Naive Bayes and Gaussian studies).
* ``draft_preprocessed``: drafted players in raw units (the regression and
  network studies).
* ``prospect_pool``: undrafted prospects to score.
* ``lambda_grid``: ridge penalties. ``cohort_plan``: train and test years of
  each study.

Both draft tables are raw exports: a player can be stored several times (exact
repeats and later revisions). Jobs work on the current rows: per id the row
with the greatest ``loaded_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.versions import latest_rows
from cohortlab.sources.tables import read_table

NORMALIZED = "draft_normalized"
PREPROCESSED = "draft_preprocessed"
POOL = "prospect_pool"
LAMBDA_GRID = "lambda_grid"
COHORT_PLAN = "cohort_plan"

KEY = "id"
LOADED_AT = "loaded_at"
LABEL = "gp_greater_than_0"
POSITIVE, NEGATIVE = "yes", "no"
TARGET = "sum_7yr_gp"

# Columns of draft_normalized that are never Naive Bayes features: keys,
# cohort, the outcomes and their label, and the load time.
NB_EXCLUDED = ["id", "player_name", "draft_year", "po_plus_minus_norm",
               "sum_7yr_gp", "sum_7yr_toi", "gp_greater_than_0", "loaded_at"]

# Naive Bayes features of draft_normalized, as its schema gives them (every
# column but the excluded ones; strings are the categorical ones).
NB_NUMERIC = ["draft_age_norm", "height_norm", "weight_norm", "overall", "css_rank_norm",
              "rs_gp_norm", "rs_g_norm", "rs_a_norm", "rs_p_norm", "rs_pim_norm",
              "rs_plus_minus_norm", "po_gp_norm", "po_g_norm", "po_a_norm", "po_p_norm",
              "po_pim_norm"]
NB_CATEGORICAL = ["country_group", "position"]

# Default cohorts of the two studies, used where no cohort_plan is read.
NB_TRAIN_YEARS = [1998, 1999, 2000]
NB_TEST_YEARS = [2001]
REG_TRAIN_YEARS = [2004, 2005, 2006]
REG_TEST_YEARS = [2007]

# Raw statistics of draft_preprocessed and prospect_pool, in table order.
GAME_STATS = ["rs_gp", "rs_g", "rs_a", "rs_p", "rs_pim", "rs_plus_minus",
              "po_gp", "po_g", "po_a", "po_p", "po_pim", "po_plus_minus"]
# Numeric regression features, in the order the design matrix uses.
REG_NUMERIC = ["draft_age", "height", "weight", "css_rank", *GAME_STATS]
REG_CATEGORICAL = ["country_group", "position"]
# Columns a regression row needs, in the order missing ones are reported.
REG_USED = [TARGET, "country_group", "position", "draft_age", "height", "weight",
            "css_rank", *GAME_STATS]
# Columns removed from draft_preprocessed before regression.
REG_DROPPED = ["id", "overall", "player_name", "country", "drafted_by",
               "gp_greater_than_0", "sum_7yr_toi", "loaded_at"]
# Naive Bayes features of the prospect scoring study.
POOL_NB_NUMERIC = ["draft_age", "height", "weight", "overall", "css_rank", *GAME_STATS]
POOL_NB_CATEGORICAL = ["country_group", "position"]

# Double columns of the two draft tables (every one is checked for gaps).
NORMALIZED_DOUBLES = ["draft_age_norm", "height_norm", "weight_norm", "css_rank_norm",
                      "rs_gp_norm", "rs_g_norm", "rs_a_norm", "rs_p_norm", "rs_pim_norm",
                      "rs_plus_minus_norm", "po_gp_norm", "po_g_norm", "po_a_norm", "po_p_norm",
                      "po_pim_norm", "po_plus_minus_norm", "sum_7yr_gp", "sum_7yr_toi"]
PREPROCESSED_DOUBLES = ["draft_age", "height", "weight", "css_rank", *GAME_STATS,
                        "sum_7yr_gp", "sum_7yr_toi"]

# Rules of validate_draft_rows: the exact values the jobs expect.
LABEL_VALUES = ["yes", "no"]
COUNTRY_GROUPS = ["EURO", "CAN", "USA"]
POSITIONS = ["C", "L", "R", "D"]


def current_rows(spark: SparkSession, base_dir: str, table: str,
                 columns: Sequence[str] | None = None,
                 versions_col: str | None = None) -> DataFrame:
    """Current rows of a draft table, keeping only ``columns`` (plus the key
    and load time) so the dedupe shuffle carries no unused column."""
    if columns is not None:
        cols = list(dict.fromkeys([KEY, LOADED_AT, *columns]))
        df = read_table(spark, base_dir, table, cols)
    else:
        df = read_table(spark, base_dir, table)
    return latest_rows(df, KEY, LOADED_AT, versions_col)


def nb_features(df: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, categorical) Naive Bayes features of a draft_normalized
    frame: every column but the excluded ones; strings are categorical."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in NB_EXCLUDED:
            continue
        if f.dataType.typeName() == "string":
            categorical.append(f.name)
        else:
            numeric.append(f.name)
    return numeric, categorical


def normalized_numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns of draft_normalized except the key and the cohort."""
    return [f.name for f in df.schema.fields
            if f.name not in ("id", "draft_year")
            and f.dataType.typeName() in ("double", "integer", "long", "float")]


def years_filter(years: Sequence[int]) -> F.Column:
    return F.col("draft_year").isin([int(y) for y in years])
