"""End-to-end CLI tests, from importing a custom panel to forecasting the next week."""

import json
import sys
from types import SimpleNamespace

import pytest

from shelfcast import cli
from shelfcast.jobs.layout import OutputLayout


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> list[dict]:
        cli.main(command.split())
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_pipeline_runs_in_one_output_dir_with_custom_window(
    run, spark, odd_dir, tmp_path
):
    out = OutputLayout(str(tmp_path))
    (imported,) = run(
        f"import-panel --source {odd_dir}/custom_panel.parquet --output {out.root}"
    )
    panel_args = f"--panel {out.panel} --history-window 14 --forecast-horizon 3"

    run(
        f"train-generator {panel_args} --output {out.root} --gan-n-critic 2 --max-epochs 2"
    )
    (sampled,) = run(
        f"generate {panel_args} --model {out.generator} --output {out.samples} --draws 2"
    )
    all_samples_args = f"--samples {out.samples} --ratio 9"
    (trained,) = run(
        f"train-forecaster {panel_args} --output {out.root} {all_samples_args}"
    )
    assert trained["n_synthetic"] == sampled["n_synthetic"] == 2 * trained["n_real"]

    model_path = out.forecaster("augmented")
    run(f"forecast --panel {out.panel} --model {model_path} --output {out.root}")
    assert (
        spark.read.parquet(out.table("next_week")).count()
        == 3 * imported["num_products"]
    )
    assert run(f"summarize-runs --source {out.root} --output {tmp_path}/runs") == [
        {"n_runs": 2}
    ]
    (metrics,) = run(f"evaluate --panel {out.panel} --model {model_path}")
    mae_by_role = {
        row["role"]: row["test_mae"] for row in run(f"report --output {out.root}")
    }
    assert mae_by_role == {
        "generator": None,
        "augmented": pytest.approx(metrics["mae"]),
    }


def test_tunes_backtests_and_scores_models_from_files(
    run, odd_dir, tmp_path, monkeypatch
):
    out = OutputLayout(str(tmp_path))
    run(f"import-panel --source {odd_dir}/custom_panel.parquet --output {out.root}")
    path_args = f"--panel {out.panel} --output {out.root}"

    grid_args = (
        '--grid {"method":["ridge"]} --grid {"method":["trees"],"n_trees":[1,2]}'
    )
    (tuned,) = run(f"tune {path_args} {grid_args}")
    (metrics,) = run(f"evaluate --panel {out.panel} --model {out.forecaster('best')}")
    assert metrics["mae"] == pytest.approx(tuned["test_mae"])
    assert len(run(f"backtest {path_args} --every-days 500")) == 1

    run(f"train-generator {path_args} --bootstrap-pool-size 4")
    (gen_metrics,) = run(f"evaluate --panel {out.panel} --model {out.generator}")
    assert (gen_metrics["model_kind"], gen_metrics["n_examples"]) == (
        "generator",
        metrics["n_examples"],
    )

    loaders = SimpleNamespace(load=lambda path: lambda histories: histories[:, -7:])
    monkeypatch.setitem(sys.modules, "own_models", loaders)
    (scored,) = run(
        f"score-checkpoints {path_args} --files {out.generator} --loader own_models:load"
    )
    assert scored["mae"] > metrics["mae"]


def test_forecast_and_experiment_accept_custom_models(
    run, spark, odd_dir, tmp_path, monkeypatch
):
    out = OutputLayout(str(tmp_path))
    (imported,) = run(
        f"import-panel --source {odd_dir}/custom_panel.parquet --output {out.root}"
    )
    (model_path := tmp_path / "own.ckpt").touch()
    echo = SimpleNamespace(
        noise_dim=1, generator=lambda noise, conditions: conditions[:, 11:14]
    )
    loaders = SimpleNamespace(
        echo=lambda _: echo, naive=lambda _: lambda histories: histories[:, 11:]
    )
    monkeypatch.setitem(sys.modules, "own_models", loaders)
    common_args = f"--panel {out.panel} --output {out.root} --history-window 14 --forecast-horizon 3"

    run(f"forecast {common_args} --model {model_path} --model-loader own_models:naive")
    assert (
        spark.read.parquet(out.table("next_week")).count()
        == 3 * imported["num_products"]
    )
    command = f"experiment {common_args} --method ridge --model-loader own_models:echo"
    n_train = {
        r["data_type"]: r["n_train"]
        for r in run(f"{command} --checkpoint {model_path}")
    }
    assert n_train["augmented"] == 2 * n_train["real_only"] > 0
    assert not (tmp_path / "generator").exists()
    with pytest.raises(SystemExit, match="needs a checkpoint"):
        run(command)


def test_query_command_writes_named_query_result(run, odd_dir, tmp_path):
    assert run(f"query source_profile --tables {odd_dir} --output {tmp_path}") == [
        {"n_rows": 8}
    ]


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="daily_panel is missing"):
        run(f"train-generator --panel {tmp_path}/absent --output {tmp_path}")
