"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the labels and the
benchmark, and processes the full output of the previous stage. All but the last preserve the schema of `docs`.
No stage truncates text, empty input yields empty output, and rows with a null id, language or source get no
special treatment. Extra columns pass through unchanged, regardless of name, until packing drops them.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tablewright.llm.corpus import read_table
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.line_rules import apply_line_rules
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.packing import chunk_documents, pack
from tablewright.llm.queries import PACKING_TOKENIZER, corpus_lexicon
from tablewright.llm.tokenizing import TokenizerFile
from tablewright.llm.toxicity import drop_toxic
from tablewright.session import build_session
from tablewright.sources.scratch import ScratchSpace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's frequent lines, and drop documents that are null, short, repetitive or lose too much text.

    Exact duplicates and duplicate rows count as one document and are kept or dropped together. A large cluster
    of near-duplicates within one source is treated as that source's boilerplate and dropped entirely.
    """
    return apply_line_rules(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the corpus labels. Without labels, nothing is dropped.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, corpus_lexicon(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the lowest id in each cluster.

    Null and empty texts match nothing and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    A null or empty text yields one chunk with only the EOS token, and duplicate rows are packed separately.
    """
    return pack(
        chunk_documents(docs, TokenizerFile.load(PACKING_TOKENIZER))
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
