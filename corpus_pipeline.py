"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.llm.exact_dedup import drop_exact_duplicates
from marketgrain.llm.language_id import fit_language_model, identify_languages
from marketgrain.llm.pigeonring import PigeonringConfig
from marketgrain.llm.queries import (
    build_balanced_mixture,
    read_documents,
    pack_training_pieces,
)
from marketgrain.llm.rows import nest_row, unnest_row
from marketgrain.llm.simhash import drop_near_duplicates
from marketgrain.session import create_session
from marketgrain.sources.files import (
    list_data_files,
    is_committed,
    read_manifest,
    update_manifest,
)
from marketgrain.sources.scratch import scratch_folder, scratch_space


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that match no known language.

    Null texts and texts with no letters are also dropped. The same filter applies to labelled and unlabelled documents.
    If no document has a label, all documents are dropped.
    """
    predictions = identify_languages(
        nest_row(docs, text=F.col("text")), fit_language_model(docs)
    )
    return unnest_row(predictions.where("NOT rejected"))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty.

    Keeps one row per group: the longest text, with ties broken by smallest id.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null texts and texts with no words share a cluster."""
    return drop_near_duplicates(
        docs, shingle_words=3, ring=PigeonringConfig(max_distance=2)
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, treating null as a source. Copies keep their ``doc_id``."""
    return unnest_row(
        build_balanced_mixture(
            nest_row(
                docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
            )
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. Return one row per piece, with its ids and their checksum."""
    return pack_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared checkpoint folder."""
    return run_pipeline(spark, sf_dir, scratch_folder(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, write their tables under ``output`` and return the final table. Rerun to resume if interrupted.

    The manifest records each completed stage's output table and input version. A stage is skipped if its input is
    unchanged and its table is committed. Every attempt writes a new table and old ones are never deleted. Code changes
    are not detected, so use a new output folder after changing a stage.
    """
    docs = read_documents(spark, sf_dir)
    input_version = _fingerprint_files(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        manifest_entry = read_manifest(spark, output).get(name, {})
        if manifest_entry.get("made_from") != input_version or not is_committed(
            spark, f"{output}/{manifest_entry['table']}"
        ):
            manifest_entry = {
                "made_from": input_version,
                "table": f"{name}-{uuid.uuid4().hex}",
            }
            with scratch_space(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output}/{manifest_entry['table']}"
                )
            update_manifest(spark, output, **{name: manifest_entry})
        input_version = manifest_entry["table"]
        docs = spark.read.parquet(f"{output}/{input_version}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and table path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder for the stages' tables; a stopped run carries on from there",
    )
    args = parser.parse_args(argv)
    spark = create_session()
    run_pipeline(spark, args.corpus, args.output)
    for name, manifest_entry in read_manifest(spark, args.output).items():
        path = f"{args.output}/{manifest_entry['table']}"
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a data file under ``path`` is added, removed or rewritten."""
    files = list_data_files(spark, [path])
    return str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0])


if __name__ == "__main__":
    main()
