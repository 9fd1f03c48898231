"""Grid search over the hyperparameters of one kind of forecaster."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from itertools import product

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame

from shelfcast.models.epochs import stable_id
from shelfcast.models.forecaster import Forecaster, ForecasterSettings, fit_forecaster
from shelfcast.models.regression import DayRows, ParamMap
from shelfcast.models.store import MODEL_FILE
from shelfcast.runtime import map_concurrently
from shelfcast.settings import WindowSpec
from shelfcast.sources import files


@dataclass(frozen=True)
class Candidate:
    """A fitted forecaster with its grid's ``kind`` and the hyperparameter values it used."""

    kind: str
    settings: dict[str, object]
    forecaster: Forecaster


@dataclass(frozen=True)
class ForecasterGrid:
    """A hyperparameter grid for one ``kind`` of forecaster.

    ``learner`` is a ``ForecasterSettings`` or any Spark ML regressor. ``values`` maps its field or
    param names to the values to try. Settings not in ``values`` keep the learner's value.
    """

    kind: str
    learner: ForecasterSettings | Estimator
    values: Mapping[str, Sequence] = field(default_factory=dict)

    def __post_init__(self) -> None:
        is_regressor = isinstance(self.learner, Estimator)
        settings = self.learner.params if is_regressor else fields(self.learner)
        if unknown := sorted(
            self.values.keys() - {setting.name for setting in settings}
        ):
            raise ValueError(f"{self.kind} forecasters have no settings {unknown}")
        if not all(map(len, self.values.values())):
            raise ValueError("every setting in a grid needs at least one value")

    def fit(
        self, examples: DataFrame, folder: str, spec: WindowSpec
    ) -> list[Candidate]:
        """Fit every combination independently, with the last setting varying fastest.

        Spark ML fits share one feature table. Each model is saved to ``folder`` on completion, so
        rerunning an interrupted search on the same examples fits only the missing models.
        """
        if isinstance(self.learner, Estimator):
            return self._fit_regressor(examples, folder, spec)

        def fit_candidate(indexed_values: tuple[int, tuple]) -> Candidate:
            index = indexed_values[0]
            overrides = dict(zip(self.values, indexed_values[1]))
            settings = replace(self.learner, **overrides)
            model_dir = files.join(folder, str(index))
            forecaster, _ = fit_forecaster(examples, model_dir, spec, settings)
            return Candidate(self.kind, overrides, forecaster)

        combinations = enumerate(product(*self.values.values()), 1)
        return map_concurrently(examples.sparkSession, fit_candidate, combinations)

    def _fit_regressor(
        self, examples: DataFrame, folder: str, spec: WindowSpec
    ) -> list[Candidate]:
        spark = examples.sparkSession
        day_rows = DayRows(examples, spec)
        builder = ParamGridBuilder()
        for name, values in self.values.items():
            builder.addGrid(self.learner.getParam(name), values)
        grid = builder.build()
        paths = [
            files.join(folder, str(self._fit_id(params, day_rows, spec)))
            for params in grid
        ]
        missing = [
            (path, params)
            for path, params in dict(zip(paths, grid)).items()
            if not files.exists(spark, files.join(path, MODEL_FILE))
        ]

        def save_model(index: int, pipeline: PipelineModel) -> None:
            path, params = missing[index]
            Forecaster.from_pipeline(pipeline, spec, self._settings(params)).save(
                spark, path
            )

        with day_rows:
            pipelines = day_rows.fit(
                self.learner, [params for _, params in missing], save_model
            )
        pipelines_by_path = {
            path: pipeline for (path, _), pipeline in zip(missing, pipelines)
        }

        def build_candidate(path: str, params: ParamMap) -> Candidate:
            pipeline = (
                pipelines_by_path.get(path) or Forecaster.load(spark, path).pipeline
            )
            forecaster = Forecaster.from_pipeline(
                pipeline, spec, self._settings(params)
            )
            return Candidate(self.kind, forecaster.settings, forecaster)

        return list(map(build_candidate, paths, grid))

    def _settings(self, params: ParamMap) -> dict[str, object]:
        param_values = {
            param.name: param.typeConverter(value) for param, value in params.items()
        }
        return {"method": type(self.learner).__name__, **param_values}

    def _fit_id(self, params: ParamMap, day_rows: DayRows, spec: WindowSpec) -> int:
        """Hash everything that determines a regressor's fit: its params, window spec and data."""
        explicit_params = filter(self.learner.isSet, self.learner.params)
        base_params = {
            param: self.learner.getOrDefault(param) for param in explicit_params
        }
        fingerprint = (
            day_rows.counts.n_train,
            day_rows.counts.n_val,
            day_rows.counts.checksum,
        )
        return stable_id(
            repr(sorted(self._settings(base_params | params).items())),
            asdict(spec),
            fingerprint,
        )
