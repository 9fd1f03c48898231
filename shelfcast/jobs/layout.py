"""Output paths and the result type shared by jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.sources import files


@dataclass(frozen=True)
class OutputLayout:
    """Paths within an output directory. Jobs sharing a directory can read each other's outputs."""

    root: str

    def table(self, name: str) -> str:
        """Return the path of the named Parquet table."""
        return files.join(self.root, f"{name}.parquet")

    @property
    def panel(self) -> str:
        """Path of the full daily panel."""
        return self.table("daily_panel")

    @property
    def generator(self) -> str:
        """Directory for the generator's model file, checkpoints and logs."""
        return files.join(self.root, "generator")

    @property
    def samples(self) -> str:
        """Path of the synthetic samples table."""
        return self.table("synthetic_samples")

    @property
    def reports(self) -> str:
        """Path of the JSON reports for all experiments."""
        return files.join(self.root, "reports.json")

    @property
    def experiments(self) -> str:
        """Directory with one marker file per completed study."""
        return files.join(self.root, "experiments")

    def forecaster(self, data_type: str) -> str:
        """Return the directory for a forecaster's model file, checkpoints and logs."""
        return files.join(self.root, f"forecaster_{data_type}")

    def result(self, data_type: str) -> str:
        """Return the path of a forecaster's single-row test result CSV."""
        return files.join(self.root, "results", f"{data_type}.csv")


@dataclass(frozen=True)
class Stored:
    """A table written by a job: its path, the DataFrame read back from it, and summary metrics."""

    path: str
    rows: DataFrame
    report: dict[str, object]
