"""Record training runs and their results for reporting.

All runs in an output directory belong to the same experiment until a study there completes. A
restarted study therefore resumes its own runs, while a subsequent study adds new records.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from shelfcast.jobs.layout import OutputLayout
from shelfcast.models.epochs import TrainingRun, stable_id, utc_now
from shelfcast.sources import files
from shelfcast.sources.parquet import write_row
from shelfcast.sources.schemas import RECORDED_RESULTS, RECORDED_RUNS, TableSchema


class Experiment:
    """The active experiment in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._layout = OutputLayout(output_dir)
        n_completed = len(files.glob(spark, self._layout.experiments, "*.ended"))
        self.id = stable_id(files.get_qualified_uri(spark, output_dir), n_completed)

    def label(self, role: str) -> str:
        """Return a label that distinguishes a run from identical runs in other experiments or roles."""
        return f"{self.id}/{role}"

    def record_run(self, run: TrainingRun, **settings: object) -> None:
        """Write the run's row to ``training_runs``."""
        metadata = {
            "started_at": run.started_at,
            "max_epochs": run.max_epochs,
            "n_train": run.n_train,
        }
        self._write(
            RECORDED_RUNS, run, {**settings, **metadata, "batch_size": run.batch_size}
        )

    def record_result(self, run: TrainingRun, **result: object) -> None:
        """Write an evaluated forecaster's row to ``run_results``."""
        val_mae = run.history[run.best_epochs[0]]["val_mae"]
        self._write(
            RECORDED_RESULTS,
            run,
            {**result, "val_mae": val_mae, "written_at": utc_now()},
        )

    def end(self) -> None:
        """Mark the experiment as complete, so later runs in this directory start a new one."""
        marker_path = files.join(self._layout.experiments, f"{self.id}.ended")
        files.write_text(self._spark, marker_path, str(utc_now()))

    def _write(
        self, schema: TableSchema, run: TrainingRun, fields: Mapping[str, object]
    ) -> None:
        row = {**fields, "run_id": run.run_id, "experiment_id": self.id}
        write_row(
            self._spark, self._layout.table(schema.name), str(run.run_id), schema, row
        )
