"""Save and load trained models for reuse in later jobs and on other corpora.

Each model is a folder containing a `model.json`. Data that grows with the corpus is stored alongside it as Parquet
tables, which the executors write and read. A folder is published as a unit, so readers never see tables and metadata
from different training runs.
"""

from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabletree.llm.abuse_grammar import Grammar
from tabletree.llm.language_model import LanguageModel
from tabletree.llm.neighbours import VectorIndex
from tabletree.llm.router import Router
from tabletree.llm.toxicity import ToxicityModel
from tabletree.sources.storage import publishing, read_json, write_json


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save the model's terms, in order of precedence, along with the grammar used to fit them."""
    _save_model(spark, folder, ToxicityModel, asdict(model))


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model saved by `save_toxicity_model`."""
    metadata = _load_metadata(spark, folder, ToxicityModel)
    return ToxicityModel(
        metadata["strengths"], metadata["bias"], Grammar(**metadata["grammar"])
    )


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save the model's filter and vocabulary shards."""
    metadata = {
        name: getattr(model, name)
        for name in ("order", "shards", "n_tokens", "n_distinct")
    }
    _save_model(spark, folder, LanguageModel, metadata, counts=model.counts)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by `save_language_model`. Its shards are read lazily from the folder."""
    metadata = _load_metadata(spark, folder, LanguageModel)
    return LanguageModel(spark.read.parquet(f"{folder}/counts"), **metadata)


def save_index(spark: SparkSession, index: VectorIndex, folder: str) -> None:
    """Save the vectors, their partition assignments and the router."""
    metadata = {
        "weights": index.router.weights.tolist(),
        "biases": index.router.biases.tolist(),
    }
    _save_model(spark, folder, VectorIndex, metadata, rows=index.rows)


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load an index saved by `save_index`. It routes queries exactly as the original did."""
    metadata = _load_metadata(spark, folder, VectorIndex)
    router = Router(np.array(metadata["weights"]), np.array(metadata["biases"]))
    return VectorIndex(spark.read.parquet(f"{folder}/rows"), router)


def _save_model(
    spark: SparkSession,
    folder: str,
    cls: type,
    metadata: dict[str, Any],
    **tables: DataFrame,
) -> None:
    with publishing(spark, folder) as staging_dir:
        for name, df in tables.items():
            df.write.parquet(f"{staging_dir}/{name}")
        write_json(
            spark, f"{staging_dir}/model.json", {"kind": cls.__name__, **metadata}
        )


def _load_metadata(spark: SparkSession, folder: str, cls: type) -> dict[str, Any]:
    metadata = read_json(spark, f"{folder}/model.json")
    if metadata.pop("kind", None) != cls.__name__:
        raise ValueError(f"{folder} does not hold a {cls.__name__}")
    return metadata
