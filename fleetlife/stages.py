"""Base class and persistence for this package's ``pyspark.ml`` stages.

A stage is a dataclass whose fields hold its parameters or fitted state. It can be used in a
``Pipeline`` alongside MLlib stages and is persisted with the standard ``save`` and ``load``.
"""

import dataclasses

from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame


class Stage(MLWritable, MLReadable):
    """Base stage that persists DataFrame fields as Parquet tables and all other fields as JSON."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        values, tables = {}, []
        for field in dataclasses.fields(self.stage):
            value = getattr(self.stage, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{field.name}")
                tables.append(field.name)
            else:
                values[field.name] = value
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, {"values": values, "tables": tables}
        )


class _StageReader(MLReader):
    def __init__(self, stage_type: type[Stage]):
        super().__init__()
        self.stage_type = stage_type

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        tables = {
            name: spark.read.parquet(f"{path}/{name}") for name in metadata["tables"]
        }
        return self.stage_type(**metadata["values"], **tables)


def store[S: MLWritable](stage: S, path: str) -> S:
    """Save ``stage`` and return it reloaded from ``path``, as a later job would load it."""
    stage.save(path)
    return type(stage).load(path)
