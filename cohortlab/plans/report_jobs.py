"""Reports over the current draft rows.

``team_draft_outcomes``: for each drafting team, how many of its current
players reached the league within seven years and how many games they
played. One team drafts far more players than the others, so the report is
a partially aggregated ``groupBy``: each task folds its rows into one small
buffer per team before the shuffle, and the hot team costs no more shuffle
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import nan_to_null
from cohortlab.plans import draft, sql_text


def team_draft_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(drafted_by, players, labelled, reached, reach_rate, mean_games,
    total_games)`` per drafting team over the current draft_preprocessed rows.

    ``reached`` counts players labelled ``yes``; ``reach_rate`` divides it by
    the labelled players (null when none are labelled). Games are the
    seven-year totals, NaN read as missing; ``mean_games`` averages the
    players with a value.
    """
    cur = draft.current_rows(spark, base_dir, draft.PREPROCESSED,
                             ["drafted_by", draft.LABEL, draft.TARGET])
    label = F.col(draft.LABEL)
    games = nan_to_null(draft.TARGET)
    return (cur.groupBy("drafted_by")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.count(label).alias("labelled"),
                 F.count(F.when(label == draft.POSITIVE, 1)).alias("reached"),
                 F.avg(games).alias("mean_games"),
                 F.sum(games).alias("total_games"))
            .select("drafted_by", "players", "labelled", "reached",
                    F.when(F.col("labelled") > 0, F.col("reached") / F.col("labelled"))
                    .alias("reach_rate"),
                    "mean_games", "total_games"))


# Per drafting team: current players, labelled ones, those labelled 'yes',
# their share, and the mean and total seven-year games.
TEAM_DRAFT_OUTCOMES_SQL = f"""WITH cur AS ({sql_text.current('draft_preprocessed')})
SELECT drafted_by, count(*) AS players, count(gp_greater_than_0) AS labelled,
       count(*) FILTER (WHERE gp_greater_than_0 = 'yes') AS reached,
       CASE WHEN count(gp_greater_than_0) > 0
            THEN CAST(count(*) FILTER (WHERE gp_greater_than_0 = 'yes') AS DOUBLE)
                 / count(gp_greater_than_0) END AS reach_rate,
       avg({sql_text.clean('sum_7yr_gp')}) AS mean_games,
       sum({sql_text.clean('sum_7yr_gp')}) AS total_games
FROM cur GROUP BY drafted_by"""
