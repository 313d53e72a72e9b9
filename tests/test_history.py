"""Version spans on hand-made loads."""

import datetime

import pytest

from cohortlab.operators.history import as_of, version_history, with_loads


def day(n):
    return datetime.datetime(2010, 1, n)


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, loaded_at timestamp_ntz, games double")


def spans(history):
    return sorted((r.id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.games)
                  for r in history.collect())


FIRST = [(1, day(1), 5.0), (1, day(1), 5.0), (1, day(9), 7.0), (2, day(3), None)]
LATER = [(1, day(20), 8.0), (1, day(5), 6.0), (2, day(3), None), (3, day(4), 1.0)]


def test_later_loads_close_versions(spark):
    history = version_history(table(spark, FIRST))
    assert spans(history) == [(1, 1, 1, 9, False, 5.0), (1, 2, 9, None, True, 7.0), (2, 1, 3, None, True, None)]
    more = with_loads(history, table(spark, LATER))
    assert spans(more) == spans(version_history(table(spark, LATER + FIRST)))
    assert spans(with_loads(more, table(spark, LATER))) == spans(more)


@pytest.mark.parametrize("moment, games", [
    (day(1), {1: 5.0}), (day(8), {1: 5.0, 2: None}), (day(9), {1: 7.0, 2: None})])
def test_table_as_of_a_moment(spark, moment, games):
    rows = as_of(version_history(table(spark, FIRST)), moment)
    assert rows.columns == ["id", "loaded_at", "games"]
    assert {r.id: r.games for r in rows.collect()} == games
