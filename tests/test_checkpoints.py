"""Test that user checkpoints load only on workers and match NumPy reference outputs."""

import os
import threading
import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from shelfcast.jobs.evaluation import score_checkpoints
from shelfcast.jobs.synthesis import generate_synthetic
from shelfcast.models.checkpoints import Checkpoint, score_checkpoint
from shelfcast.plans import errors
from shelfcast.settings import CONDITION_ARRAY_COLS, PRODUCT_DATE_KEYS
from shelfcast.sources.synthetic import read_synthetic
from tests.compare import assert_rows_equal, column_to_matrix
from tests.frames import collect_sorted_tuples

SHAPES = {"forecaster": (30, 7), "generator": (16 + 40, 7), "critic": (7 + 40,)}
WEIGHTS = {
    role: np.random.default_rng(0).normal(size=shape) for role, shape in SHAPES.items()
}


@pytest.fixture
def paths(tmp_path):
    """Return paths to a forecaster file and to generator directories with and without a critic."""
    np.savez(tmp_path / "last.npz", forecaster=WEIGHTS["forecaster"])
    for name, roles in {
        "gan [1]": ("generator", "critic"),
        "sampler": ("generator",),
    }.items():
        (tmp_path / name).mkdir()
        np.savez(
            tmp_path / name / "last.npz", **{role: WEIGHTS[role] for role in roles}
        )
    rel_paths = {"linear": "last.npz", "gan": "gan [1]", "sampler": "sampler"}
    return {name: str(tmp_path / rel_path) for name, rel_path in rel_paths.items()}


@pytest.fixture
def loads(tmp_path_factory):
    """Return a directory that records each model load as a marker file prefixed with the PID."""
    return tmp_path_factory.mktemp("loads")


@pytest.fixture
def loader(loads):
    def load(path):
        (loads / f"{os.getpid()}.{uuid.uuid4().hex}").touch()
        weights = dict(np.load(Path(path, "last.npz") if os.path.isdir(path) else path))
        lock = threading.Lock()

        def make_network(role):
            def forward(*inputs):
                with lock:
                    return np.hstack(inputs) @ weights[role]

            return forward

        if "forecaster" in weights:
            return make_network("forecaster")
        return SimpleNamespace(
            noise_dim=16, **{role: make_network(role) for role in weights}
        )

    return load


def test_unpicklable_models_match_numpy(spark, examples, paths, loader, tmp_path):
    with pytest.raises(TypeError, match="cannot pickle"):
        cloudpickle.dumps(loader(paths["gan"]))
    scored = score_checkpoints(examples, paths, loader, str(tmp_path))
    joined = scored.scores.join(
        examples.table().drop("split", "target_sales"), [*PRODUCT_DATE_KEYS]
    )
    linear, gan = (
        joined.filter(f"checkpoint = '{name}'").toArrow() for name in ("linear", "gan")
    )
    assert linear.num_rows == gan.num_rows == examples.table("val", "test").count()

    conditions = [column_to_matrix(gan, name) for name in CONDITION_ARRAY_COLS]
    for table, output_col, role, inputs in (
        (linear, "forecast", "forecaster", [column_to_matrix(linear, "sales_history")]),
        (gan, "generated", "generator", [column_to_matrix(gan, "noise"), *conditions]),
        (
            gan,
            "real_score",
            "critic",
            [column_to_matrix(gan, "target_sales"), *conditions],
        ),
        (
            gan,
            "fake_score",
            "critic",
            [column_to_matrix(gan, "generated"), *conditions],
        ),
    ):
        np.testing.assert_allclose(
            column_to_matrix(table, output_col), np.hstack(inputs) @ WEIGHTS[role], 1e-9
        )
    noise = column_to_matrix(gan, "noise")
    assert max(abs(noise.mean()), abs(noise.var() - 1)) < 4 / noise.size**0.5
    assert len(np.unique(noise)) == noise.size

    not_null_exprs = (
        f"isnotnull({name}) AS {name}" for name in ("forecast", "noise", "fake_score")
    )
    assert collect_sorted_tuples(
        scored.scores.selectExpr("checkpoint", *not_null_exprs).distinct()
    ) == [
        ("gan", False, True, True),
        ("linear", True, False, False),
        ("sampler", False, True, False),
    ]
    assert errors.all_metrics(spark, str(tmp_path)).filter("mae > 0").count() == 3 * 2
    critic_run_ids = collect_sorted_tuples(
        errors.critic_report(spark, str(tmp_path)), "run_id"
    )
    assert critic_run_ids == [(scored.run_ids["gan"],)] * 2


def test_workers_load_checkpoint_copy_once_and_scores_are_independent_of_batch_size(
    examples, paths, loader, loads
):
    val_df = examples.table("val")
    small_batch_df = score_checkpoint(
        val_df.repartition(24), paths["gan"], loader, batch_size=5
    )
    expected = score_checkpoint(val_df, paths["gan"], loader)
    np.savez(Path(paths["gan"], "last.npz"), forecaster=WEIGHTS["forecaster"])
    actual = small_batch_df.toArrow()
    loads_by_pid = Counter(int(path.stem) for path in loads.iterdir())
    assert set(loads_by_pid.values()) == {1} and len(loads_by_pid) < 24
    assert os.getpid() not in loads_by_pid
    assert actual["generated"].null_count == 0
    assert_rows_equal(actual, expected)


def test_workers_get_local_path_when_shared_folder_is_remote(
    spark, examples, paths, loader, tmp_path, monkeypatch
):
    (tmp_path / "mounted").mkdir()
    mount_key = "fs.viewfs.mounttable.remote.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, (tmp_path / "mounted").as_uri())
    expected = score_checkpoint(examples.table("val"), paths["gan"], loader)
    monkeypatch.setattr(
        "shelfcast.runtime.shared_folder", lambda _: "viewfs://remote/shared"
    )
    assert_rows_equal(
        score_checkpoint(examples.table("val"), paths["gan"], loader), expected
    )


def test_missing_checkpoint_or_wrong_output_shape_raises(
    examples, paths, loader, tmp_path
):
    with pytest.raises(FileNotFoundError, match="checkpoint 'lost' is missing"):
        score_checkpoints(
            examples, paths | {"lost": "absent.npz"}, loader, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
    with pytest.raises(
        Exception, match=r"returned shape \(\d+, 30\), expected \(\d+, 7\)"
    ):
        score_checkpoint(
            examples.table("val"), paths["linear"], lambda _: np.abs
        ).collect()


def test_custom_forecaster_requires_only_sales_history(examples, paths, loader):
    history_df = examples.table("val").select("sales_history")
    predictions = Checkpoint(paths["linear"], loader).predict(history_df).toArrow()
    expected = column_to_matrix(predictions, "sales_history") @ WEIGHTS["forecaster"]
    np.testing.assert_allclose(
        column_to_matrix(predictions, "prediction"), expected, 1e-9
    )


def test_custom_generator_uses_independent_noise_per_draw(examples, paths, loader):
    val_df = examples.table("val")
    draws_df = Checkpoint(paths["gan"], loader).draw(
        val_df.drop("target_sales"), draws=3
    )
    scored_df = score_checkpoint(val_df, paths["gan"], loader).select(
        *PRODUCT_DATE_KEYS, "generated"
    )
    assert_rows_equal(draws_df.filter("draw = 1").select(scored_df.columns), scored_df)
    two_draws_df = Checkpoint(paths["gan"], loader, batch_size=7).draw(
        val_df.repartition(5), draws=2
    )
    assert_rows_equal(two_draws_df.drop("target_sales"), draws_df.filter("draw < 3"))

    samples = draws_df.orderBy(*PRODUCT_DATE_KEYS, "draw").toArrow()
    noise_weights, condition_weights = np.vsplit(WEIGHTS["generator"], [16])
    conditions = np.hstack(
        [column_to_matrix(samples, name) for name in CONDITION_ARRAY_COLS]
    )
    first_day_noise = (
        column_to_matrix(samples, "generated") - conditions @ condition_weights
    )[:, 0].reshape(-1, 3)
    covariance = np.cov(first_day_noise.T) / np.sum(noise_weights[:, 0] ** 2)
    np.testing.assert_allclose(
        covariance, np.eye(3), atol=5 / len(first_day_noise) ** 0.5
    )


def test_custom_generator_writes_valid_samples(
    spark, examples, paths, loader, tmp_path
):
    sampler = Checkpoint(paths["sampler"], loader)
    path = str(tmp_path / "samples.parquet")
    result = generate_synthetic(examples, sampler, path, draws=2)
    n_valid = read_synthetic(spark, path).examples().count()
    assert (
        n_valid == result.report["n_synthetic"] == 2 * examples.timeline.count("train")
    )


def test_rejects_wrong_model_kind(examples, paths, loader):
    with pytest.raises(Exception, match="holds no generator"):
        Checkpoint(paths["linear"], loader).draw(examples.table("val")).collect()
    with pytest.raises(Exception, match="not a forecaster"):
        Checkpoint(paths["gan"], loader).predict(examples.table("val")).collect()
