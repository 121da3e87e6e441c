"""Store a corpus as a single sequence of token ids, in shards of directly addressable codes (DAC).

    <folder>/shard-<task>-<number>.dac      complete documents in ascending `doc_id` order, and their lengths
    <folder>/index/                         Parquet: each shard's name, start position and token count

The index is written last, so a missing index indicates an incomplete write.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tablewright.llm.corpus import doc_id, whole_text
from tablewright.llm.dac import DacReader, write_codes
from tablewright.llm.task_files import (
    repartition_by_file,
    create_file,
    create_folder,
    open_file,
)
from tablewright.llm.tasks import (
    BATCH_BYTES,
    Columns,
    as_columns,
    iter_rows,
    batch_by_size,
    map_batches,
    map_partitions,
    split_batches,
)
from tablewright.llm.tokenizing import (
    ENCODED_BYTES,
    ID_BYTES,
    ID_TYPE,
    TokenizerFile,
    id_bytes,
)
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordered import SlicedWindow
from tablewright.sources.files import FileSystem
from tablewright.sources.scratch import ScratchSpace

# Positions are matched to shards by an equi-join on `span`, a bucket of 2**SPAN_BITS consecutive positions.
SPAN_BITS = 22


class TokenFiles:
    """A tokenized corpus stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        folder = FileSystem(spark, folder).absolute(folder)
        index_df = spark.read.schema("name string, start long, n_tokens long").parquet(
            f"{folder}/index"
        )
        self.shards = index_df.select(
            concat(lit(f"{folder}/"), "name").alias("file"), "start", "n_tokens"
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer: TokenizerFile,
        folder: str,
        eos_id: int = 0,
        shard_ids: int = 1 << 22,
    ) -> TokenFiles:
        """Tokenize each text, append `eos_id`, and write the ids to a new folder in ascending `doc_id` order.

        A shard is closed after the document that brings it to `shard_ids` tokens. Null or empty text produces
        only `eos_id`. Null document ids sort first, rows with duplicate ids are all written in text hash order,
        and other columns are ignored. Empty input produces an empty index and no shards.
        """
        spark = docs.sparkSession
        folder = create_folder(spark, folder)

        def encode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int | None, bytes]]:
            for batch in split_batches(batches, ENCODED_BYTES):
                encoded_docs = (
                    ids + id_bytes([eos_id])
                    for ids in tokenizer.encode(batch["text"]).to_pylist()
                )
                yield from zip(
                    batch["task"].to_pylist(), batch["doc_id"].to_pylist(), encoded_docs
                )

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard_number, shard in enumerate(
                batch_by_size(
                    encode(batches), lambda row: len(row[2]), shard_ids * ID_BYTES
                )
            ):
                (partition_id, *_), doc_ids, encoded_docs = zip(*shard)
                name = f"shard-{partition_id:06d}-{shard_number:04d}.dac"
                ids = np.frombuffer(b"".join(encoded_docs), ID_TYPE)
                doc_metadata = json.dumps(
                    [
                        doc_ids,
                        [len(encoded_doc) // ID_BYTES for encoded_doc in encoded_docs],
                    ]
                )
                with create_file(f"{folder}/{name}") as file:
                    write_codes(file, ids, {"documents": doc_metadata.encode()})
                yield as_columns(
                    [
                        {
                            "task": partition_id,
                            "number": shard_number,
                            "name": name,
                            "n_tokens": len(ids),
                        }
                    ]
                )

        texts_df = docs.select(doc_id(), whole_text()).withColumn(
            "tie", xxhash64("text")
        )
        sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        partitioned_df = sorted_df.select(
            spark_partition_id().alias("task"), "doc_id", "text"
        )
        with ScratchSpace(spark) as scratch:
            schema = "task int, number int, name string, n_tokens long"
            shards_df = scratch.keep(
                map_partitions(partitioned_df, write_shards, schema)
            )
            offsets_df = SlicedWindow(shards_df, ["task", "number"]).running_sum(
                shards_df, col("n_tokens"), "end"
            )
            offsets_df.selectExpr(
                "name", "end - n_tokens AS start", "n_tokens"
            ).write.parquet(f"{folder}/index")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian uint32)."""

        def iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for shard in iter_rows(batches):
                with open_file(shard["file"]) as file:
                    reader = DacReader(file)
                    ids, doc_metadata = reader.read_all(), json.loads(
                        reader.section("documents")
                    )
                start = 0
                for document_id, length in zip(*doc_metadata):
                    encoded_doc = ids[start : start + length].tobytes()
                    yield {
                        "doc_id": document_id,
                        "start": shard["start"] + start,
                        "n_tokens": length,
                        "ids": encoded_doc,
                    }
                    start += length

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return map(
                as_columns,
                batch_by_size(
                    iter_documents(batches), lambda row: len(row["ids"]), BATCH_BYTES
                ),
            )

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(
            repartition_by_file(self.shards, self.shards.count()), read_shards, schema
        )

    def ids_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each distinct in-range `position` by random access, decoding no other tokens."""

        def lookup_ids(batch: pa.RecordBatch) -> Columns:
            ids = []
            for uri, rows in groupby(batch.to_pylist(), itemgetter("file")):
                with open_file(uri) as file:
                    reader = DacReader(file)
                    ids += [reader[row["position"] - row["start"]] for row in rows]
            return {"position": batch["position"], "token_id": ids}

        first_position = col("start")
        last_position = col("start") + col("n_tokens") - 1
        spans = sequence(
            shiftright(first_position, SPAN_BITS), shiftright(last_position, SPAN_BITS)
        )
        requested_df = positions.select(col("position").cast("long")).distinct()
        requested_df = requested_df.withColumn(
            "span", shiftright("position", SPAN_BITS)
        )
        joined_df = lookup_join(
            requested_df,
            self.shards.withColumn("span", explode(spans)),
            "span",
            "inner",
        )
        in_range_df = joined_df.filter(
            col("position").between(first_position, last_position)
        ).repartition("file")
        return map_batches(
            in_range_df.sortWithinPartitions("position"),
            lookup_ids,
            "position long, token_id long",
        )
