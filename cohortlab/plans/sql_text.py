"""Pieces of plain SQL (DuckDB dialect) that state what the jobs compute.

The jobs themselves are DataFrame plans. These texts restate several of them
as ordinary SQL over the same tables, registered as views under their names,
so a second engine can check the results. The pieces here build the common
parts: current rows, NaN read as null, and long (feature, value) forms.
"""

from __future__ import annotations

from collections.abc import Sequence


def current(table: str, key: str = "id", order: str = "loaded_at") -> str:
    """Per key, the row with the greatest load time."""
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order} DESC) = 1")


def is_nan(expr: str) -> str:
    """NaN test through the value's text. DuckDB 2.0 folds ``isnan`` to false
    on Parquet columns whose statistics do not mention NaN, so ``isnan``
    cannot be trusted on a view over Parquet files."""
    return f"(CAST(CAST({expr} AS DOUBLE) AS VARCHAR) = 'nan')"


def clean(expr: str) -> str:
    """The value as a double, NaN read as null."""
    return f"CASE WHEN {is_nan(expr)} THEN NULL ELSE CAST({expr} AS DOUBLE) END"


def missing(expr: str, numeric: bool) -> str:
    return f"({expr} IS NULL OR {is_nan(expr)})" if numeric else f"({expr} IS NULL)"


def numeric_long(source: str, columns: Sequence[str], keep: Sequence[str],
                 name: str = "feature") -> str:
    """One row per source row and column: ``(*keep, name, x)``, NaN as null."""
    keep_sql = ", ".join(keep)
    prefix = f"{keep_sql}, " if keep else ""
    return "\n  UNION ALL ".join(
        f"SELECT {prefix}'{c}' AS {name}, {clean(c)} AS x FROM {source}" for c in columns)


def string_long(source: str, columns: Sequence[str], keep: Sequence[str],
                name: str = "feature") -> str:
    """One row per source row and column: ``(*keep, name, level)``."""
    keep_sql = ", ".join(keep)
    prefix = f"{keep_sql}, " if keep else ""
    return "\n  UNION ALL ".join(
        f"SELECT {prefix}'{c}' AS {name}, CAST({c} AS VARCHAR) AS level FROM {source}"
        for c in columns)


def naive_bayes_ctes(train_sql: str, label: str, numeric: Sequence[str],
                     categorical: Sequence[str]) -> str:
    """CTEs ``train``, ``gauss``, ``freq``, ``priors`` and ``nb_model`` (the
    long model table) of a fit on the rows of ``train_sql``."""
    return f"""train AS (SELECT * FROM ({train_sql}) WHERE {label} IS NOT NULL),
num AS ({numeric_long('train', numeric, [f'{label} AS label'])}),
gauss AS (SELECT feature, label, count(x) AS n, avg(x) AS mean, var_pop(x) AS variance
          FROM num GROUP BY feature, label),
cat AS ({string_long('train', categorical, [f'{label} AS label'])}),
freq AS (SELECT feature, label, level, count(*) AS n,
                CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY feature, label) AS prob
         FROM cat WHERE level IS NOT NULL GROUP BY feature, label, level),
priors AS (SELECT CAST({label} AS VARCHAR) AS label, count(*) AS n,
                  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS prior
           FROM train GROUP BY 1),
nb_model AS (
  SELECT CAST(NULL AS VARCHAR) AS feature, 'prior' AS kind, label, CAST(NULL AS VARCHAR) AS level,
         n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance, prior AS prob FROM priors
  UNION ALL SELECT feature, 'gaussian', label, NULL, n, mean, variance, NULL FROM gauss
  UNION ALL SELECT feature, 'category', label, level, n, NULL, NULL, prob FROM freq)"""


def naive_bayes_scoring_ctes(test_sql: str, key: str, numeric: Sequence[str],
                             categorical: Sequence[str], positive: str = "yes",
                             negative: str = "no", floor: str = "1e-9") -> str:
    """CTEs ``test``, ``lookup`` (key, feature, log_yes, log_no) and
    ``scored`` (key, log_odds, prediction); needs ``naive_bayes_ctes``."""
    return f"""test AS ({test_sql}),
tnum AS ({numeric_long('test', numeric, [key])}),
tcat AS ({string_long('test', categorical, [key])}),
g AS (SELECT p.feature, p.mean AS mp, greatest(p.variance, {floor}) AS vp,
             q.mean AS mq, greatest(q.variance, {floor}) AS vq
      FROM gauss p JOIN gauss q ON p.feature = q.feature
      WHERE p.label = '{positive}' AND q.label = '{negative}'
        AND p.mean IS NOT NULL AND q.mean IS NOT NULL),
lv AS (SELECT feature, level,
              max(CASE WHEN label = '{positive}' THEN prob END) AS pp,
              max(CASE WHEN label = '{negative}' THEN prob END) AS pq
       FROM freq GROUP BY feature, level),
lookup AS (
  SELECT t.{key}, t.feature,
         -ln(2 * pi() * g.vp) / 2 - (t.x - g.mp) * (t.x - g.mp) / (2 * g.vp) AS log_yes,
         -ln(2 * pi() * g.vq) / 2 - (t.x - g.mq) * (t.x - g.mq) / (2 * g.vq) AS log_no
  FROM tnum t JOIN g ON t.feature = g.feature WHERE t.x IS NOT NULL
  UNION ALL
  SELECT t.{key}, t.feature, ln(greatest(coalesce(lv.pp, 0), {floor})),
         ln(greatest(coalesce(lv.pq, 0), {floor}))
  FROM tcat t JOIN lv ON t.feature = lv.feature AND t.level = lv.level),
prior_term AS (SELECT ln(max(CASE WHEN label = '{positive}' THEN prior END)
                         / max(CASE WHEN label = '{negative}' THEN prior END)) AS z FROM priors),
odds AS (SELECT test.{key}, (SELECT z FROM prior_term)
                + coalesce(sum(lookup.log_yes - lookup.log_no), 0) AS log_odds
         FROM test LEFT JOIN lookup ON test.{key} = lookup.{key} GROUP BY test.{key}),
scored AS (SELECT {key}, log_odds,
                  CASE WHEN log_odds >= 0 THEN '{positive}' ELSE '{negative}' END AS prediction
           FROM odds)"""
