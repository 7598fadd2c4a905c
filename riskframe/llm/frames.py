"""DataFrame helpers shared by the corpus operators."""

import pickle
import uuid

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 << 20


def text_or_empty(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_key(id_column: str, text: str) -> Column:
    """Build a document join key that distinguishes different texts with a null or duplicate id."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_name = temp_column_name()
    nested = df.withColumn(temp_name, struct_column)
    return (
        nested.drop(*nested.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


class _PickleByValue:
    """Wrapper that pickles an object along with its class definition and unpickles as that object."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an instance of one of this package's classes. Its size must not depend on the corpus size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def broadcast_if_small(
    stored_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if it fits in ``max_bytes``; otherwise its join shuffles."""
    size_bytes = (
        stored_df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return F.broadcast(stored_df) if size_bytes <= max_bytes else stored_df


def filter_by_keys(
    docs: DataFrame, key: Column, stored_keys: DataFrame, how: str
) -> DataFrame:
    """Semi-join (``how="semi"``) or anti-join (``"anti"``) ``docs`` on ``key`` against a single-column table."""
    temp_name = temp_column_name()
    return docs.join(
        broadcast_if_small(stored_keys).toDF(temp_name), key == F.col(temp_name), how
    )
