"""Bounded samples of labelled texts, on which small models are trained."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text_blocks import text_bytes


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                    rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text bytes, row offsets and labels of at most ``rows`` documents where ``learn`` holds.

    The documents are chosen by a hash of their id, on the labels alone; only their
    texts are then read.  Rows without a label or text are left out.
    """
    chosen = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("label").isNotNull() & learn).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # The limit bounds what is broadcast and what is collected.
    found = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "text", "label").toArrow().sort_by("doc_id").combine_chunks())
    if not found.num_rows:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, np.int64)
    text = found["text"].combine_chunks() if isinstance(found["text"], pa.ChunkedArray) else found["text"]
    return *text_bytes(text), found["label"].to_numpy().astype(np.int64)
