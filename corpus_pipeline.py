"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `sf_dir` is
the directory containing the `documents`, quality `labels` and `benchmark` Parquet tables. Every stage
except the last preserves the `documents` columns. See each stage's underlying operator for how it handles
null or empty text, missing ids and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mailmill.llm.decontamination import drop_contaminated
from mailmill.llm.quality_rules import DecisionList
from mailmill.llm.queries import packed_pieces, quality_labels, read_corpus_table
from mailmill.llm.repeats import drop_repeats
from mailmill.llm.simhash import drop_near_duplicates
from mailmill.session import build_session
from mailmill.sources.scratch import Workspace, stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality check (including empty texts) or a rule learned from the labels."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return DecisionList.fit(training_docs, quality_labels(spark, sf_dir)).filter(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster linked by a Hamming distance of at most 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of at least 100 bytes, drop documents left empty, and recompute `n_chars`."""
    deduped_docs = drop_repeats(docs, min_bytes=100)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with its token ids."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage_fn) = STAGES
    with Workspace(spark) as workspace:
        for _, stage_fn in filter_stages:
            docs = workspace.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
