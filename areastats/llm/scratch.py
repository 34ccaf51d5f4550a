"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import pickle
import uuid
from functools import lru_cache

from pyarrow import fs
from pyspark.sql import DataFrame

from areastats.session import shared_dir


def new_folder(spark, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once and read it back, so that a lost executor costs no more than the step after it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rest(columns: list[str], taken: list[str]) -> str:
    """A column name that none of `columns` has, whatever their case, for a helper column."""
    name = "_" + "_".join(taken)
    while name.lower() in {c.lower() for c in columns}:
        name = "_" + name
    return name


def write_file(folder: str, data: bytes) -> str:
    """Write `data` to a new file in `folder`, which all executors reach; returns its path."""
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{place}/{name}") as out:
        out.write(data)
    return f"{folder}/{name}"


@lru_cache(maxsize=2)
def read_object(path: str):
    """What `write_file` stored of a pickled object. A worker keeps the last two, as tasks ask for the same ones again."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        return pickle.loads(file.read())
