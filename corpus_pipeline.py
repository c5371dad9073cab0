"""Build a training mix from raw documents in five stages, materializing each stage's output for the next.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py TABLES OUTPUT

Every stage processes texts without truncation, preserves extra columns regardless of name, and accepts empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallysheet.llm.corpus import read_table
from tallysheet.llm.decontamination import drop_contaminated
from tallysheet.llm.languages import fit_language_identifier, filter_by_language
from tallysheet.llm.mixing import mix_documents
from tallysheet.llm.near_duplicates import drop_near_duplicates
from tallysheet.llm.pieces import load_vocabulary
from tallysheet.llm.queries import default_mix_config
from tallysheet.llm.secret_scan import redact_secrets
from tallysheet.session import build_session
from tallysheet.sources.workspace import Scratch, new_temp_path, save_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as being mostly in one of the corpus's labelled languages.

    Null, empty and letterless texts are dropped, as are ties between languages. Rows with a null ``lang`` are
    classified like any other, and duplicate rows are kept or dropped together. If the corpus has no labels, every
    text containing a letter is kept.
    """
    return filter_by_language(docs, fit_language_identifier(docs, load_vocabulary()))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are kept once, and a null id is kept only if its cluster has no other id. Null and empty texts
    are not treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, leaving the rest of the text intact. All rows are kept, including nulls and duplicates."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to each source's target, returning one row per ``copy``.

    Null is treated as a separate source. Texts with no words are dropped, duplicate rows are sampled together, and
    an existing ``copy`` column is overwritten.
    """
    return mix_documents(docs, default_mix_config())


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the mix, saved to shared storage."""
    return build_mix(spark, sf_dir, new_temp_path(spark, "training-mix"))


def build_mix(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Write the training mix to ``output_path``. Intermediate tables are deleted afterwards."""
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        docs = read_table(spark, input_dir, "documents")
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, input_dir))
        return save_table(final_stage(spark, docs, input_dir), output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Build a training mix from raw documents."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the mix, which is created or replaced"
    )
    arguments = parser.parse_args()
    build_mix(build_session("corpus pipeline"), arguments.tables, arguments.output)
