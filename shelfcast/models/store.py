"""Model persistence: JSON documents with model settings, and weight tables with one row per unit.

Artifacts that cannot be stored as JSON, such as Spark ML pipelines, are saved in a subdirectory
that the document references.
"""

import json
import re
import uuid
from collections.abc import Callable
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.network import DenseNetwork
from shelfcast.runtime import create_summary_df
from shelfcast.sources import files
from shelfcast.sources.schemas import MODEL_WEIGHTS

MODEL_FILE = "model.json"
# Networks are serialized with every task, so cap their size when collecting them to the driver.
MAX_UNITS = 4096
_DOCUMENT_SUFFIX_PATTERN = re.compile(r"/(runs/\d+/checkpoints/)?[^/]+$")


def save_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a model document as JSON, overwriting any existing file."""
    files.write_text(spark, path, json.dumps(document))


def load_document(spark: SparkSession, path: str, *kinds: str) -> dict:
    """Load the model file at ``path``, or the latest model or checkpoint if it is a directory."""
    expected_kind = " or ".join(kinds)
    if files.is_directory(spark, path):
        patterns = (MODEL_FILE, "runs/*/checkpoints/*.json")
        candidates = [
            file for pattern in patterns for file in files.glob(spark, path, pattern)
        ]
        if not candidates:
            raise FileNotFoundError(f"no saved {expected_kind} in {path}")
        path = max(candidates, key=lambda file: file.modified).path
    files.require_exists(spark, path, f"the saved {expected_kind}")
    document = json.loads(files.read_text(spark, path))
    if document.get("kind") not in kinds:
        raise ValueError(f"{path} holds no {expected_kind}")
    return document


def save_artifact(
    spark: SparkSession,
    model_dir: str,
    write_fn: Callable[[str], None],
    name: str | None = None,
) -> str:
    """Save an artifact with ``write_fn`` unless ``name`` is already complete, and return its name.

    Artifacts are never overwritten, so documents that reference earlier ones remain valid.
    """
    if name is None or not files.is_fully_written(spark, files.join(model_dir, name)):
        name = f"parts/{uuid.uuid4().hex}"
        write_fn(files.join(model_dir, name))
        files.write_text(spark, files.join(model_dir, name, files.SUCCESS_MARKER), "")
    return name


def resolve_artifact_path(spark: SparkSession, path: str, name: str) -> str:
    """Return an artifact's glob-escaped path, given the ``path`` passed to ``load_document``."""
    if not files.is_directory(spark, path):
        path = _DOCUMENT_SUFFIX_PATTERN.sub("", files.get_absolute_path(spark, path))
    files.require_exists(spark, files.join(path, name), "a part of the saved model")
    return files.escape_glob(files.join(path, name))


def network_from_table(
    weights_df: DataFrame, name: str, n_inputs: int, clamp_output: bool = True
) -> DenseNetwork:
    """Load the network ``name``, validating layer shapes against ``n_inputs`` and each other."""
    model_df = weights_df.filter(F.col("model_name") == name)
    units = model_df.orderBy("layer_no", "unit_no").limit(MAX_UNITS + 1).collect()
    if not 0 < len(units) <= MAX_UNITS:
        raise ValueError(f"model {name!r} must have between 1 and {MAX_UNITS} units")
    sizes, layers = [n_inputs], []
    for layer_no, rows in groupby(units, key=lambda unit: unit.layer_no):
        layer = [[*unit.weights, unit.bias] for unit in rows]
        if any(len(unit) != sizes[-1] + 1 for unit in layer):
            raise ValueError(
                f"each unit in layer {layer_no} of {name!r} needs {sizes[-1]} weights"
            )
        sizes.append(len(layer))
        layers.append(np.transpose(layer).ravel())
    return DenseNetwork(sizes, np.concatenate(layers), clamp_output)


def network_to_table(
    spark: SparkSession, network: DenseNetwork, name: str
) -> DataFrame:
    """Convert a network to the weight table format read by ``network_from_table``."""
    units = (
        dict(
            zip(
                MODEL_WEIGHTS.columns,
                (name, layer_no, unit_no, unit[-1], unit[:-1].tolist()),
            )
        )
        for layer_no, layer in enumerate(network.layers, 1)
        for unit_no, unit in enumerate(layer.T, 1)
    )
    return create_summary_df(spark, units, MODEL_WEIGHTS.ddl)
