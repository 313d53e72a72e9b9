"""The Gram-matrix cross-validation against literal refits in NumPy: for
every penalty and fold, solve on the rows outside the fold and sum squared
residuals on the fold."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.features import Scaler
from cohortlab.plans import draft
from cohortlab.plans import ridge_jobs as R
from cohortlab.plans.scaling_jobs import ridge_scaling_study


@pytest.fixture(scope="module")
def study(spark, small_dir):
    st = R.fit_study(spark, small_dir)
    folded, _, _ = R.folded_train(st.prep)
    design = st.prep.design(folded.select(*st.prep.rows.columns, "fold"))
    folds = {r["id"]: r["fold"] for r in folded.select("id", "fold").collect()}
    rows = design.select("id", "x", "t").collect()
    x = np.array([r["x"] for r in rows])
    t = np.array([r["t"] for r in rows])
    f = np.array([folds[r["id"]] for r in rows])
    test = st.prep.design(st.prep.rows.filter(F.col("split") == "test")).collect()
    return st, x, t, f, np.array([r["x"] for r in test]), np.array([r["t"] for r in test])


def test_fold_fits_match_refits(study):
    st, x, t, f, _, _ = study
    for li, (_, lam) in enumerate(st.grid):
        for k in range(st.cv.slots):
            out = f != k
            a = lam * np.eye(x.shape[1]) + x[out].T @ x[out]
            w = np.linalg.pinv(a, rcond=1e-15) @ (x[out].T @ t[out])
            sse = float(((t[~out] - x[~out] @ w) ** 2).sum())
            rel = 1e-3 if lam == 0 else 1e-6
            assert st.cv.sse[li, k] == pytest.approx(sse, rel=rel, abs=1e-12)
            if lam > 0:
                np.testing.assert_allclose(st.cv.weights[li, k], w, rtol=1e-5, atol=1e-10)
            assert st.cv.n_rows[k] == int((~out).sum())


def test_error_curve_uses_averaged_weights(study):
    st, _, _, _, xt, tt = study
    for li, (_, lam) in enumerate(st.grid):
        w = st.cv.mean_weights()[li]
        rel = 1e-3 if lam == 0 else 1e-6
        assert st.test_errors[li] == pytest.approx(float(((tt - xt @ w) ** 2).sum()), rel=rel)
    assert st.cv.validation_error() == pytest.approx(st.cv.sse.sum(axis=1) / 10)


def test_weight_norm_shrinks_with_penalty(study):
    st, *_ = study
    norms = [np.linalg.norm(st.cv.mean_weights()[li]) for li in range(1, len(st.grid))]
    assert all(a >= b - 1e-12 for a, b in zip(norms, norms[1:]))


def test_gram_matrix_query(spark, small_dir, study):
    _, x, t, _, _, _ = study
    z = np.hstack([x, t[:, None]])
    full = z.T @ z
    cells = R.gram_matrix(spark, small_dir).collect()
    assert len(cells) == full.shape[0] * (full.shape[0] + 1) // 2
    for r in cells[:: max(1, len(cells) // 500)]:
        assert r["value"] == pytest.approx(full[r["i"], r["j"]], rel=1e-9, abs=1e-9)
    assert full[0, 0] == len(t)


def test_design_rows_have_one_length(spark, small_dir):
    lengths = R.design_matrix(spark, small_dir).select(F.size("x").alias("p")).distinct().collect()
    assert len(lengths) == 1


def test_best_and_top_terms(spark, small_dir, study):
    st, *_ = study
    best = {r["criterion"]: r for r in R.best_lambda(spark, small_dir).collect()}
    val = st.cv.validation_error()
    assert best["validation"]["validation_error"] == pytest.approx(val.min())
    top = R.top_terms(spark, small_dir).filter("criterion = 'validation'").orderBy("rank").collect()
    w = st.cv.mean_weights()[int(np.argmin(val))]
    assert [r["weight"] for r in top] == pytest.approx(sorted(w, reverse=True)[:5])


def test_sse_law(spark, small_dir, study):
    st, *_ = study
    sse = R.sum_squared_error(spark, small_dir).first()["sse"]
    assert sse == pytest.approx(st.test_errors[st.choice("validation")], rel=1e-7)
    one = R.batched_metric(spark, small_dir, batch_size=10 ** 9).first()
    assert one["batches"] == 1 and one["batched_sse"] == pytest.approx(sse, rel=1e-9)


def test_error_curve_tsv_round_trip(spark, small_dir):
    written = {r["lam_idx"]: r for r in R.ridge_result_tables_write(spark, small_dir).collect()}
    direct = {r["lam_idx"]: r for r in R.ridge_error_curve(spark, small_dir).collect()}
    assert written.keys() == direct.keys()
    for k, r in direct.items():
        assert written[k]["test_error"] == pytest.approx(r["test_error"], rel=1e-12)


def test_study_job_curve_equals_the_curve_query(spark, odd_dir, scratch):
    """The whole study reads its rows from the table it writes once; its error
    curve is the one computed straight from the tables."""
    job = sorted(tuple(r) for r in R.ridge_cv_draft_job(spark, odd_dir, out_dir=scratch)
                 .collect())
    direct = sorted(tuple(r) for r in R.ridge_error_curve(spark, odd_dir).collect())
    assert len(job) == len(direct) == 8
    for a, b in zip(job, direct):
        assert a[:2] == b[:2]
        assert a[2] == pytest.approx(b[2], rel=1e-9)
        assert a[3] == pytest.approx(b[3], rel=1e-9)


def test_fold_errors_agree_with_the_curve(spark, small_dir):
    rows = R.ridge_fold_errors(spark, small_dir).collect()
    curve = {r["lam_idx"]: r for r in R.cv_mean_error(spark, small_dir).collect()}
    best = min(curve.values(), key=lambda r: r["validation_error"])["lam_idx"]
    for idx, r in curve.items():
        mine = [f for f in rows if f["lam_idx"] == idx]
        # No penalty at all leaves the system nearly singular.
        assert sum(f["sse"] for f in mine) == pytest.approx(
            10 * r["validation_error"], rel=1e-3 if r["lam"] == 0 else 1e-7)
        assert {f["chosen"] for f in mine} == {idx == best}
    for k in range(10):
        ratios = [f["ratio"] for f in rows if f["fold"] == k and f["n_rows"]]
        assert not ratios or min(ratios) == 1.0


def test_scaling_study_matches_refits(spark, small_dir, study):
    st, *_ = study
    got = {(r["scale"], r["fitted_on"], r["lam_idx"]): r
           for r in ridge_scaling_study(spark, small_dir).collect()}
    assert len(got) == 4 * len(st.grid)
    columns = [*draft.REG_NUMERIC, draft.TARGET]
    folded, _, _ = R.folded_train(st.prep)
    rows = {"train": folded.select(*st.prep.rows.columns, "fold"),
            "test": st.prep.rows.filter("split = 'test'").withColumn("fold", F.lit(-1))}
    for scale, kind in (("variance", "variance"), ("std", "zscore")):
        parts = {}
        for split, of in (("train", "train"), ("test", "test"), ("test", "train")):
            scaler = Scaler.fit(st.prep.rows.filter(F.col("split") == of), columns, kind)
            design = st.prep.spec.design(rows[split], scaler, [
                "fold", scaler.expr(draft.TARGET).alias("t")]).collect()
            variance = scaler.stats[None][draft.TARGET][1]
            parts[split, of] = (np.array([r["x"] for r in design]), np.array([r["t"] for r in design]),
                                np.array([r["fold"] for r in design]),
                                variance if kind == "variance" else variance ** 0.5)
        x, t, f, games = parts["train", "train"]
        for idx, lam in st.grid[1:]:
            squares, weights = 0.0, []
            for k in range(st.cv.slots):
                out = f != k
                a = lam * np.eye(x.shape[1]) + x[out].T @ x[out]
                weights.append(np.linalg.pinv(a, rcond=1e-15) @ (x[out].T @ t[out]))
                squares += ((t[~out] - x[~out] @ weights[-1]) ** 2).sum()
            for fitted_on, of in (("each", "test"), ("train", "train")):
                xt, tt, _, unit = parts["test", of]
                error = np.sqrt(np.mean((tt - xt @ np.mean(weights, axis=0)) ** 2)) * unit
                row = got[scale, fitted_on, idx]
                assert row["validation_rmse"] == pytest.approx(np.sqrt(squares / len(t)) * games, rel=1e-6)
                assert row["test_rmse"] == pytest.approx(error, rel=1e-6)
    for scale in ("variance", "std"):
        for fitted_on in ("each", "train"):
            mine = [r for k, r in got.items() if k[:2] == (scale, fitted_on)]
            best = min(mine, key=lambda r: (r["validation_rmse"], r["lam_idx"]))
            assert [r for r in mine if r["chosen"]] == [best]
