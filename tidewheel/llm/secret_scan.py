"""Detect credentials with a trigram inverted index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean query over trigrams. The postings of those trigrams
are intersected per document, and a pattern is evaluated only on the documents that satisfy its
query. A rule with no required trigram is evaluated on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring,
    when,
)

from tidewheel.llm.frames import join_by_id, deduplicate_by_id, materialize
from tidewheel.llm.trigrams import MATCH_ALL, build_trigram_query

_BLOCK_BYTES = 1024


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Java regular expression that must not match the empty string.

    Matches are leftmost and non-overlapping. A match whose `group` is shorter than `min_length` is
    dropped, and the text it consumed is not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credential formats that are publicly documented by their issuers or in standards.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: bearer [A-Za-z0-9+/_.~=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Return a (`trigram`, `doc_id`) row for every byte trigram of each lowercased text.

    The result contains duplicates. To scan a corpus repeatedly, store the distinct rows sorted by
    trigram and pass that table to `find_secrets`. Texts are split into blocks first, so row size
    does not grow with text length.
    """

    def explode_chunks(df: DataFrame, stride: int) -> DataFrame:
        last_start = greatest(octet_length("bytes") - 2, lit(1))
        starts = explode(sequence(lit(1), last_start, lit(stride))).alias("start")
        chunk = substring("bytes", col("start"), stride + 2)
        return df.select("*", starts).select("doc_id", chunk.alias("bytes"))

    bytes_df = docs.select("doc_id", lower("text").cast("binary").alias("bytes"))
    return explode_chunks(explode_chunks(bytes_df, _BLOCK_BYTES), 1).select(
        col("bytes").cast("string").alias("trigram"), "doc_id"
    )


def find_candidate_rules(postings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return `doc_id` and `candidates`, the indices of the rules whose trigram query it satisfies.

    Postings are grouped by document, so a trigram present in every document is not a hot key.
    """
    queries = {
        index: build_trigram_query(rule.pattern) for index, rule in enumerate(rules)
    }
    queries = {index: query for index, query in queries.items() if query != MATCH_ALL}
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    matched = [
        when(query.holds(col("present")), index) for index, query in queries.items()
    ]
    return (
        postings.filter(col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("present"))
        .select(
            "doc_id",
            array_compact(array(*matched).cast("array<int>")).alias("candidates"),
        )
        .filter(size("candidates") > 0)
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per match with `doc_id`, `rule` (its index), `kind`, `start` and `end`.

    A span covers the full match, in code points, and spans of different rules may overlap. Null and
    empty texts have no matches, and an empty input gives an empty result. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    postings = build_trigram_postings(docs) if postings is None else postings
    joined_df = join_by_id(
        docs, materialize(find_candidate_rules(postings, rules)), "left"
    )
    rule_matches = array(
        *(_match_rule(rule, index) for index, rule in enumerate(rules))
    )
    matches_df = (
        joined_df.select("doc_id", posexplode(rule_matches).alias("rule", "matches"))
        .select("doc_id", "rule", posexplode("matches").alias("number", "match"))
        .select(
            "doc_id",
            "rule",
            "number",
            *(
                length(f"match.{field}").alias(field)
                for field in ("gap", "whole", "value")
            ),
        )
        .filter("whole IS NOT NULL")
    )
    running_window = Window.partitionBy("doc_id", "rule").orderBy("number")
    end = F.sum(col("gap") + col("whole")).over(running_window)
    kind = lit([rule.kind for rule in rules])[col("rule")]
    min_length = lit([rule.min_length for rule in rules])[col("rule")]
    return (
        matches_df.withColumn("end", end)
        .filter(col("value") >= min_length)
        .select(
            "doc_id", "rule", kind.alias("kind"), expr("end - whole AS start"), "end"
        )
    )


def _match_rule(rule: SecretRule, rule_index: int) -> Column:
    """Return each match with its capture group and preceding gap, or null if there are none."""
    pattern = lit(rule.pattern)
    has_match = col("text").rlike(rule.pattern)
    if build_trigram_query(rule.pattern) != MATCH_ALL:
        has_match = when(array_contains("candidates", rule_index), has_match)
    matches = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    return when(has_match, matches)
