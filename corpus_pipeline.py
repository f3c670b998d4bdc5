"""From raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py <folder with documents.parquet> <output folder>

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All but the last preserve the input schema, including extra columns. Any column may be
null, texts are never truncated, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from swaptally.llm.corpus import read_table
from swaptally.llm.language_id import (
    drop_unknown_languages,
    learn_min_scores,
    learn_profiles,
)
from swaptally.llm.mixing import mix_sources
from swaptally.llm.near_duplicates import drop_near_duplicates
from swaptally.llm.quality_rules import drop_low_quality
from swaptally.llm.queries import TRAINING_MIX, pack_for_training
from swaptally.session import build_session
from swaptally.sources.folders import Folder
from swaptally.sources.scratch import intermediates, store_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null or empty text fails the minimum word count."""
    return drop_low_quality(docs)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn language profiles from the labelled documents and drop documents that match none.

    Each language's minimum score is also learned from the labelled documents. Unlabelled
    documents are filtered the same way. If no document has a label, all are kept.
    """
    profiles = learn_profiles(docs)
    return drop_unknown_languages(
        docs, profiles, min_score=learn_min_scores(docs, profiles)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per group.

    Exact duplicate rows are reduced to one. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the target source weights. Null counts as a source."""
    return mix_sources(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    previous_result = None
    for name, stage in STAGES:
        stage_result = store_result(partial(stage, spark, docs, sf_dir), name)
        if previous_result:
            previous_result.discard()
        docs = stage_result.rows
        previous_result = stage_result
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, str]:
    """Run all stages, checkpoint each as Parquet under `output_dir`, and return the paths.

    A marker file is published once a stage's output is fully written, so an interrupted run
    resumes at the first stage without one. An output directory is tied to one `data_dir` and to
    the documents it contained when the first stage ran.
    """
    output = Folder(spark, output_dir)
    source = Folder(spark, data_dir).qualified_path()
    docs, paths = read_table(spark, data_dir), {}
    if (recorded_source := output.remember("_source", source)) != source:
        raise ValueError(
            f"{output_dir} holds the stages of {recorded_source}; give a new output folder"
        )
    for name, stage in STAGES:
        marker = f"_done-{name}"
        if not output.holds(marker):
            attempt_dir = f"{name}-{uuid4().hex}"
            with intermediates():
                stage(spark, docs, data_dir).write.parquet(output.child(attempt_dir))
            output.publish_text(marker, attempt_dir)
        paths[name] = output.child(output.read_text(marker))
        docs = spark.read.parquet(paths[name])
    return paths


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the stages, or that of a stopped run"
    )
    args = parser.parse_args()
    spark = build_session()
    for name, path in run_with_checkpoints(spark, args.data, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
