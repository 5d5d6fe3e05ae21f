"""Documents as operators pass them through Arrow: id, text, and the rest.

The caller's columns travel inside one struct, so no name of theirs can clash
with an operator's own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from phrasecast.llm.words import free_memory


def column(name: str) -> Column:
    return F.col(f"`{name}`")


def carry(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Columns ``id``, ``text`` as bytes, and ``row`` with all but the text."""
    rest = [column(c) for c in docs.columns if c != text]
    return docs.select(column(key).cast("bigint").alias("id"),
                       column(text).cast("binary").alias("text"), F.struct(*rest).alias("row"))


def restore(out: DataFrame, docs: DataFrame, added: list[str], text: str = "text") -> DataFrame:
    """The columns of ``docs`` as carried in ``out``, then ``added``; an added
    column replaces one of the same name."""
    old = [F.col("text").cast("string").alias(text) if c == text else F.col("row").getField(c).alias(c)
           for c in docs.columns if c not in added]
    return out.select(*old, *added)


def schema(df: DataFrame, keep: list[str], added: str) -> StructType:
    """The fields ``keep`` of ``df`` and those of the DDL string ``added``."""
    return StructType([df.schema[c] for c in keep] + list(_parse_datatype_string(added).fields))


def per_batch(df: DataFrame, keep: list[str], added: str,
              work: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Map each Arrow batch to its ``keep`` columns and the arrays of ``work``."""
    fields = schema(df, keep, added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(batch.schema.get_field_index(c)) for c in keep]
                    + [x if isinstance(x, pa.Array) else pa.array(x) for x in work(batch)], names=fields.names)
        free_memory()

    return df.mapInArrow(run, fields)


def documents(spark, folder: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return df.select(*columns) if columns else df
