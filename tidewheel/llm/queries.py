"""Queries that run each corpus operator on the full `documents` table, one row per document."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)

from tidewheel.llm.decision_lists import DecisionList
from tidewheel.llm.decontamination import LeakRule, find_leaks
from tidewheel.llm.frames import assign_fold, materialize
from tidewheel.llm.jaccard import similarity_classes
from tidewheel.llm.kernel_ridge import KernelClassifier
from tidewheel.llm.language import LanguageModel
from tidewheel.llm.mixing import PowerSmoothing, Mixture
from tidewheel.llm.pii import PiiTagger
from tidewheel.llm.pii_patterns import PATTERN_KINDS
from tidewheel.llm.records import read_token_records, write_token_records
from tidewheel.llm.secret_scan import GENERIC_RULES, find_secrets
from tidewheel.llm.spans import count_spans_of_kind, format_spans
from tidewheel.llm.statistics import quality_features, text_statistics
from tidewheel.llm.token_counts import token_count
from tidewheel.llm.topics import profile_documents
from tidewheel.replay import get_table_path
from tidewheel.session import new_scratch_path, ensure_parallelism

MIX_TARGETS = {
    "source": PowerSmoothing(0.7),
    "lang": PowerSmoothing(0.7),
    "topic": PowerSmoothing(0.5),
}
MIX_BUDGET = 0.5
LEAK_RULE = LeakRule(excerpt_words=13)
TOKEN_LIMIT = 512
END_OF_DOCUMENT = 2
MIN_QUALITY_SCORE = 0.7


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, calibrated sampling probability and selection flag."""
    return sample_balanced_mix(_read_documents(spark, data_dir))


def sample_balanced_mix(docs: DataFrame) -> DataFrame:
    """Sample half of the tokens, downweighting large sources, languages and topics."""
    profiles_df = profile_documents(docs)
    sampled_df = Mixture.fit(profiles_df, MIX_TARGETS, MIX_BUDGET).draw(profiles_df)
    return sampled_df.select(*profiles_df.columns, "mix.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of the pattern-matched PII, plus all detected spans."""
    tagger = PiiTagger.bootstrap(_table(spark, data_dir, "documents"))
    tagged_df = _read_documents(spark, data_dir).select(
        "doc_id", tagger.spans("text").alias("found")
    )
    return _span_report(
        tagged_df, F.filter("found", lambda span: span.by_pattern), PATTERN_KINDS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity.

    `n_excerpts` counts the items that are only partially quoted, for at least 13 words.
    """
    leaks_df = find_leaks(
        _read_documents(spark, data_dir),
        _table(spark, data_dir, "benchmark"),
        LEAK_RULE,
    )
    doc_leaks_df = leaks_df.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("items"),
        F.max("similarity").alias("best"),
        count_if("is_excerpt").alias("excerpts"),
    )
    return (
        _read_doc_ids(spark, data_dir)
        .join(doc_leaks_df, "doc_id", "left")
        .select(
            "doc_id",
            col("items").isNotNull().alias("contaminated"),
            coalesce(array_size("items"), lit(0)).cast("long").alias("n_items"),
            concat_ws(",", col("items").cast("array<string>")).alias("item_ids"),
            coalesce("best", lit(0.0)).alias("similarity"),
            zeroifnull("excerpts").alias("n_excerpts"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    prediction = fit_language_model(_table(spark, data_dir, "documents")).predict(
        "text"
    )
    docs = _read_documents(spark, data_dir)
    return docs.select(
        "doc_id", _is_held_out(5, 0).alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.family",
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labels in `docs`, excluding the 20% holdout."""
    return LanguageModel.fit(docs.filter(~_is_held_out(5, 0)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a document as kept unless it is too short, repetitive or rejected by a learned rule."""
    features_df, feature_cols = _compute_text_features(spark, data_dir)
    rules = DecisionList.fit(
        _join_quality_labels(spark, data_dir, features_df), feature_cols, "quality"
    )
    base_failed = expr(
        "counts.n_words < 10 OR 100 * counts.n_repeat_words > 20 * counts.n_words"
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return features_df.select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        base_failed.alias("base_failed"),
        (~base_failed & rules.rejected_by().isNull()).alias("kept"),
        rules.rejected_by().alias("rejected_by"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts_df = _read_documents(spark, data_dir).select(
        "doc_id", n_bytes.alias("n_bytes"), token_count("text").alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as binary records to the shared scratch directory and list them."""
    return export_tokens(_table(spark, data_dir, "documents"), new_scratch_path(spark))


def export_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Write token records to `path` and read back each record's offset, length and checksum."""
    write_token_records(docs, path, END_OF_DOCUMENT)
    return read_token_records(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% from training."""
    features_df, feature_cols = _compute_text_features(spark, data_dir)
    held_out = _is_held_out(4, 2)
    train_df = _join_quality_labels(spark, data_dir, features_df.filter(~held_out))
    score = KernelClassifier.fit(train_df, feature_cols, "quality").score()
    scored_df = features_df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def exposed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of secrets matched by generic rules, plus spans from all rules."""
    span = struct("start", "rule", "kind", "end")
    matches_df = find_secrets(_table(spark, data_dir, "documents"))
    spans_df = matches_df.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("found")
    )
    return _span_report(
        _read_doc_ids(spark, data_dir).join(spans_df, "doc_id", "left"),
        F.filter("found", lambda match: match.rule < len(GENERIC_RULES)),
        tuple(rule.kind for rule in GENERIC_RULES),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return similarity_classes(_table(spark, data_dir, "documents"))


def reference_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL for the query function named `query_name`."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(_table(spark, data_dir, "documents"))


def _read_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id").dropna().distinct()


def _is_held_out(n_folds: int, fold: int) -> Column:
    return assign_fold("doc_id", n_folds).eqNullSafe(fold)


def _compute_text_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return each document's `counts` and quality features, along with the feature column names.

    The counts are materialized so that the text is read only once.
    """
    counts_df = _read_documents(spark, data_dir).select(
        "doc_id", text_statistics("text").alias("counts")
    )
    features = quality_features("counts")
    return materialize(counts_df).withColumns(features), list(features)


def _join_quality_labels(
    spark: SparkSession, data_dir: str, features_df: DataFrame
) -> DataFrame:
    return features_df.join(
        _table(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id"
    )


def _span_report(
    df: DataFrame, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    return df.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans_of_kind("base", kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )
