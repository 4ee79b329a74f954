"""Save and load trained models so that they can be reused across Spark applications.

The executors write a distributed model's DataFrames as Parquet. Its other fields do not grow with
the corpus and go into one JSON file. That file is written last and acts as the commit marker.
"""

import json
from base64 import b64decode, b64encode
from dataclasses import is_dataclass
from typing import get_args

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from haberdash.llm.language_model import LanguageModel, Parent, Sampler
from haberdash.llm.quality import QualityModel
from haberdash.llm.semi_crf import SpanModel
from haberdash.llm.url_filter import UrlModel
from haberdash.sources.storage import Folder

Model = LanguageModel | QualityModel | SpanModel | UrlModel

_METADATA_FILE = "model.json"
_RECORD_TYPES = {cls.__name__: cls for cls in (*get_args(Model), Parent, Sampler)}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new or empty directory. Raises FileExistsError if it is not empty."""
    directory = Folder(spark, path)
    if directory.names():
        raise FileExistsError(directory.uri)

    def serialize(value: object, name: str) -> object:
        if isinstance(value, DataFrame):
            value.write.parquet(f"{directory.uri}/{name}")
            return {"table": name}
        if isinstance(value, np.ndarray):
            encoded = b64encode(value.tobytes()).decode()
            return {"array": encoded, "type": value.dtype.str, "shape": value.shape}
        if type(value) in _RECORD_TYPES.values():
            fields = vars(value) if is_dataclass(value) else value._asdict()
            serialized = {
                field: serialize(item, field) for field, item in fields.items()
            }
            return {"record": type(value).__name__, "fields": serialized}
        if isinstance(value, list | tuple):
            return [serialize(item, name) for item in value]
        return value

    directory.create_text(_METADATA_FILE, json.dumps(serialize(model, "model")))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`. Raises FileNotFoundError if missing or incomplete."""
    directory = Folder(spark, path)
    if not directory.holds(_METADATA_FILE):
        raise FileNotFoundError(f"{directory.uri}/{_METADATA_FILE}")

    def deserialize(serialized: object) -> object:
        match serialized:
            case {"table": name}:
                return spark.read.parquet(f"{directory.uri}/{name}")
            case {"array": encoded, "type": dtype, "shape": shape}:
                return np.frombuffer(b64decode(encoded), dtype).reshape(shape)
            case {"record": name, "fields": fields}:
                return _RECORD_TYPES[name](
                    **{field: deserialize(item) for field, item in fields.items()}
                )
            case list():
                return tuple(map(deserialize, serialized))
        return serialized

    return deserialize(json.loads(directory.read_text(_METADATA_FILE)))
