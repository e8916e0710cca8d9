"""Near-duplicate detection with SimHash (Charikar, 2002). Fingerprints are deduplicated before clustering."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, row_number
from xxhash import xxh64_intdigest

from convlift.llm.components import connected_components
from convlift.llm.frames import document_key, restore_input_columns, alias_input_columns
from convlift.llm.hamming_links import find_spanning_edges
from convlift.operators.joins import lookup
from convlift.sources.store import stored

SEED = 42
# Maximum number of shingle hashes unpacked into bits at a time, regardless of text length.
HASH_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """Cluster documents by transitively linking fingerprints within a Hamming distance of ``max_distance``.

    A fingerprint bit is 1 if it is set in more than half of the XXH64 hashes of the text's shingles: all n-grams
    of ``shingle_words`` words, with ASCII letters lowercased. A shorter text is a single shingle. Texts with no
    words, including null, have fingerprint zero and are clustered like any other.
    """

    shingle_words: int = 4
    max_distance: int = 4
    id_column: str = "doc_id"
    text_column: str = "text"

    def fingerprint(self) -> Column:
        """Return the text's 64-bit fingerprint as a signed integer."""
        shingle_words = self.shingle_words

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
                pa.int64(),
            )

        return arrow_udf(fingerprint_batch, "bigint")(
            col(self.text_column).cast("binary")
        )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each row's id, its ``fingerprint``, and the minimum id in its cluster as ``component_id``.

        The text column is read once and not shuffled. A cluster whose ids are all null has a null ``component_id``.
        """
        doc_id = col("document.id").alias(self.id_column)
        return self._members(documents).select(
            doc_id, "fingerprint", col("keeper.id").alias("component_id")
        )

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, the one with the minimum id, preserving the input columns."""
        canonical_keys = (
            self._members(documents)
            .filter("document = keeper")
            .select("document")
            .distinct()
        )
        # A materialized key has nullable fields. Matching its type exactly lets the join reuse the window's shuffle.
        key = document_key(self.id_column, self.text_column).cast(
            canonical_keys.schema["document"].dataType
        )
        keyed = alias_input_columns(documents, document=key)
        # Spark applies this limit in each task before the shuffle, so heavily duplicated rows do not cause skew.
        ranked = keyed.withColumn(
            "repeat",
            row_number().over(Window.partitionBy("document").orderBy("document")),
        )
        return restore_input_columns(
            ranked.filter("repeat = 1").join(canonical_keys, "document"), documents
        )

    def _members(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``document`` key and ``fingerprint``, and the minimum key in its cluster as ``keeper``."""
        key = document_key(self.id_column, self.text_column)
        hashed = stored(
            documents.select(
                key.alias("document"), self.fingerprint().alias("fingerprint")
            )
        )
        by_fingerprint = hashed.groupBy("fingerprint")
        vertices = stored(
            by_fingerprint.agg(
                F.min("document").alias("first"), count("*").alias("rows")
            )
        )
        clusters = connected_components(
            find_spanning_edges(vertices, self.max_distance)
        ).toDF("fingerprint", "leader")

        duplicates = lookup(vertices, clusters, ["fingerprint"]).filter(
            "leader IS NOT NULL OR rows > 1"
        )
        cluster_members = stored(
            duplicates.withColumn("leader", coalesce("leader", "fingerprint"))
        )
        canonical_keys = stored(
            cluster_members.groupBy("leader").agg(F.min("first").alias("keeper"))
        )
        canonical_lookup = stored(
            lookup(cluster_members, canonical_keys, ["leader"]).select(
                "fingerprint", "keeper"
            )
        )
        return lookup(hashed, canonical_lookup, ["fingerprint"]).withColumn(
            "keeper", coalesce("keeper", "document")
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, HASH_BATCH_SIZE), "<u8")):
        set_bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * set_bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "little", signed=True)
