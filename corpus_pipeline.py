"""Corpus pipeline: language ID, deduplication, decontamination, source mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR RECORDS_DIR

Each stage reads the full output of the previous stage and is written to Parquet before the next
one starts. Filter stages pass rows through unchanged, including any extra columns, and every stage
returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidewheel.llm.decontamination import drop_contaminated
from tidewheel.llm.frames import (
    ScratchDir,
    deduplicate_by_id,
    materialize,
    semi_join_ids,
)
from tidewheel.llm.jaccard import drop_near_duplicates
from tidewheel.llm.language import filter_by_language
from tidewheel.llm.queries import (
    LEAK_RULE,
    sample_balanced_mix,
    export_tokens,
    fit_language_model,
)
from tidewheel.replay import get_table_path
from tidewheel.session import build_session, new_scratch_path, ensure_parallelism


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`."""
    return filter_by_language(ensure_parallelism(docs), fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Repeated rows are collapsed to one, and rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a 13-gram from one. Empty texts are kept."""
    return drop_contaminated(
        docs, spark.read.parquet(get_table_path(sf_dir, "benchmark")), LEAK_RULE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to rebalance the mix. A null source or language is its own group."""
    docs = deduplicate_by_id(docs)
    return semi_join_ids(docs, sample_balanced_mix(docs).filter("sampled"))


def write_records(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write token records to `path` (default: shared scratch) and list them as read back."""
    path = path or new_scratch_path(spark)
    return export_tokens(docs, path).withColumn("dataset", lit(path))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_records", write_records),
]


def run(spark: SparkSession, sf_dir: str, records_path: str | None = None) -> DataFrame:
    """Run all stages on the dataset's `documents` table, then delete the intermediate tables."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    *filter_stages, (_, write_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(write_stage(spark, docs, sf_dir, records_path))


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training records."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("records_dir", help="new folder for the token records")
    args = parser.parse_args()
    records_df = run(build_session("corpus"), args.data_dir, args.records_dir)
    records_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
