"""Training loop with metric logging, early stopping and resumable checkpoints."""

import datetime as dt
import hashlib
import json
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.store import save_document
from shelfcast.models.training_set import ExampleCounts, TrainingSet
from shelfcast.runtime import create_summary_df
from shelfcast.settings import BATCH_SIZE
from shelfcast.sources import files
from shelfcast.sources.metric_logs import write_log_line

logger = logging.getLogger(__name__)

Metrics = dict[str, float | None]

MAX_CHECKPOINTS = 3


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``max_epochs``, or after ``patience`` consecutive epochs without improvement.

    An epoch counts as an improvement if it reduces the best loss so far by more than the fraction
    ``min_gain``.
    """

    max_epochs: int = 50
    patience: int = 10
    min_gain: float = 0.0

    def __post_init__(self) -> None:
        if min(self.max_epochs, self.patience) < 1:
            raise ValueError("max_epochs and patience must be at least 1")

    def is_due(self, losses: Sequence[float]) -> bool:
        """Return whether training should stop, given the loss of each completed epoch."""
        best_loss, stalled_epochs = math.inf, 0
        for loss in losses:
            stalled_epochs = (
                0 if loss < best_loss * (1 - self.min_gain) else stalled_epochs + 1
            )
            best_loss = min(best_loss, loss)
        return len(losses) >= self.max_epochs or stalled_epochs >= self.patience


@dataclass(frozen=True)
class EpochResult:
    """Result of one combined evaluation and training pass over the examples.

    ``loss`` and ``scores`` evaluate the ``weights`` produced by the previous pass. ``proposal``
    holds the updated weights for the next pass, and ``training`` holds the metrics of that update.
    """

    weights: np.ndarray
    loss: float | None
    scores: Metrics
    proposal: np.ndarray | None
    training: Metrics = field(default_factory=dict)


def stable_id(*parts: object) -> int:
    """Return a deterministic, non-negative 60-bit hash of JSON-serializable values."""
    return int(
        hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:15], 16
    )


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, as stored in logs and records."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


class TrainingRun:
    """Manages one model's metric log and checkpoints under ``<folder>/runs/<run_id>``.

    The run ID is a hash of the model settings, the data and ``label``. Rerunning with the same
    inputs resumes from the last checkpoint, while changing the settings or the panel data starts a
    new run. The log counts one step per ``batch_size`` training examples.

    Checkpoints have fixed names: ``last.json`` and three ``best-N.json`` files. A better epoch
    overwrites the worst of those three, so the file count stays bounded across resumes.
    """

    def __init__(
        self,
        folder: str,
        header: Mapping[str, object],
        data: TrainingSet | ExampleCounts,
        label: str = "",
        batch_size: int = BATCH_SIZE,
    ) -> None:
        self.run_id = stable_id(header, label, data.n_train, data.n_val, data.checksum)
        self.folder = files.join(folder, "runs", str(self.run_id))
        self.n_train = data.n_train
        self.n_val = data.n_val
        self.batch_size = batch_size
        self.started_at, self.max_epochs = utc_now(), 1
        self.history: list[Metrics] = []
        self._losses: list[float] = []
        self._kept: list[int | None] = [None] * MAX_CHECKPOINTS
        self._header = dict(header)
        self._spark: SparkSession = data.spark

    @property
    def best_epochs(self) -> list[int]:
        """Epoch indices sorted by ascending loss, with the earlier epoch first on ties."""
        return sorted(range(len(self._losses)), key=self._losses.__getitem__)

    def train(
        self,
        train_fn: Callable[[np.ndarray, int], EpochResult],
        initial_weights: np.ndarray,
        serialize_fn: Callable[[np.ndarray], dict],
        stopping: EarlyStopping,
        eval_fn: Callable[[np.ndarray, int], EpochResult] | None = None,
    ) -> dict:
        """Train until ``stopping`` triggers and return the best epoch's model document.

        ``train_fn(proposal, epoch)`` runs one Spark job, and ``serialize_fn`` converts weights to
        model document fields. Every checkpoint is a loadable model document.
        ``eval_fn`` is a cheaper, evaluation-only pass used for the last allowed epoch.
        """
        self.max_epochs = stopping.max_epochs
        pending = self._resume()
        if pending is None:
            pending = _serialize_pending_state(train_fn(initial_weights, 0))
        while not stopping.is_due(self._losses):
            epoch = len(self.history) + 1
            if "judged" in pending:
                # A completed run was extended, so compute the update its last epoch skipped.
                pending = _serialize_pending_state(
                    train_fn(np.array(pending["judged"]), epoch - 1)
                )
            epoch_fn = eval_fn if eval_fn and epoch == stopping.max_epochs else train_fn
            result = epoch_fn(np.array(pending["proposal"]), epoch)
            metrics = {**pending["training"], **result.scores}
            pending = _serialize_pending_state(result)
            self._end_epoch(serialize_fn(result.weights), metrics, result.loss, pending)
        return {**self._best_model(), "stopping": asdict(stopping)}

    def train_once(self, fit_fn: Callable[[], tuple[dict, Metrics]]) -> dict:
        """Run a one-shot fit as a single epoch, skipping it if a checkpoint already exists."""
        if self._resume() is None:
            self._end_epoch(*fit_fn(), loss=None, pending={})
        return self._best_model()

    def log(self, metrics: Metrics, epoch: int) -> None:
        """Log metrics for the next or an earlier epoch, sequenced after all completed epochs."""
        n_steps = max(len(self.history), epoch + 1) * math.ceil(
            self.n_train / self.batch_size
        )
        self._write_line(
            len(self.history) + 1, {"epoch": epoch, "step": n_steps, **metrics}
        )
        logger.info("Run %d, epoch %d: %s", self.run_id, epoch, metrics)

    def epoch_table(self) -> DataFrame:
        """Return one row of metrics per completed epoch; ``is_best`` flags the selected epoch."""
        counts = {"n_train": self.n_train, "n_val": self.n_val}
        rows = (
            {
                "epoch": epoch,
                **counts,
                **metrics,
                "is_best": epoch == self.best_epochs[0],
            }
            for epoch, metrics in enumerate(self.history)
        )
        metric_names = dict.fromkeys(
            name for metrics in self.history for name in metrics
        )
        metric_columns = "".join(f"{name} double, " for name in metric_names)
        ddl = (
            f"epoch int, n_train bigint, n_val bigint, {metric_columns}is_best boolean"
        )
        return create_summary_df(self._spark, rows, ddl)

    def _write_line(self, log_seq: int, fields: Mapping[str, object]) -> None:
        line = {
            "log_seq": log_seq,
            "run_id": self.run_id,
            "logged_at": utc_now(),
            **fields,
        }
        write_log_line(self._spark, files.join(self.folder, "log"), line)

    def _checkpoint(self, name: str) -> str:
        return files.join(self.folder, "checkpoints", f"{name}.json")

    def _best_model(self) -> dict:
        path = self._checkpoint(f"best-{self._kept.index(self.best_epochs[0])}")
        return json.loads(files.read_text(self._spark, path))

    def _end_epoch(
        self, model: dict, metrics: Metrics, loss: float | None, pending: dict
    ) -> None:
        current_epoch = len(self.history)
        self.log(metrics, epoch=current_epoch)
        self.history.append(metrics)
        self._losses.append(math.inf if loss is None or math.isnan(loss) else loss)
        if current_epoch in (top_epochs := self.best_epochs[:MAX_CHECKPOINTS]):
            self._kept[[epoch in top_epochs for epoch in self._kept].index(False)] = (
                current_epoch
            )
        document = {**self._header, **model, "epoch": current_epoch}
        progress = {
            "started_at": self.started_at.isoformat(),
            "history": self.history,
            "losses": self._losses,
            "kept": self._kept,
            "pending": pending,
        }
        save_document(
            self._spark, self._checkpoint("last"), {**document, "progress": progress}
        )
        self._keep_if_among_best(document)

    def _keep_if_among_best(self, document: dict) -> None:
        if document["epoch"] in self._kept:
            name = f"best-{self._kept.index(document['epoch'])}"
            save_document(self._spark, self._checkpoint(name), document)

    def _resume(self) -> dict | None:
        if not files.exists(self._spark, self._checkpoint("last")):
            self._write_line(0, {"step": 0})
            return None
        document = json.loads(files.read_text(self._spark, self._checkpoint("last")))
        progress = document.pop("progress")
        self.history, self._losses = progress["history"], progress["losses"]
        self.started_at = dt.datetime.fromisoformat(progress["started_at"])
        self._kept = progress["kept"]
        # The run may have been interrupted between writing last.json and best-N.json.
        self._keep_if_among_best(document)
        logger.info("Run %d resumes after epoch %d", self.run_id, len(self.history) - 1)
        return progress["pending"]


def _serialize_pending_state(result: EpochResult) -> dict:
    if result.proposal is None:
        return {"judged": result.weights.tolist()}
    return {"proposal": result.proposal.tolist(), "training": result.training}
