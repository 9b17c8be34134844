"""Document quality rules and host-level blocking, implemented with built-in SQL functions only.

A host is blocked entirely if most of its documents violate a rule, since its other documents are rarely better.
Failure rates are first shrunk towards the corpus rate, so that a few bad documents cannot block a small host.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
)

from propensity.llm.tables import (
    WORD_PATTERN,
    filter_kept_rows,
    let,
    text_hash,
    select_texts,
    with_group_totals,
)
from propensity.runtime import checkpoint_dataframe

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH = (2.0, 1_000.0)

_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; violating any of the first five counts as a host failure.

    Attributes:
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of words covered by trigrams that repeat within the document.
        max_symbol_percent: Maximum number of symbols per 100 words.
        max_dup_line_percent: Maximum percentage of lines that duplicate an earlier line.
        max_mean_word_length: Maximum mean word length, in characters.
        max_host_failure_rate: Shrunk failure rate above which a host is blocked.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.5

    def rejects(self) -> Column:
        """Return a predicate on the quality metrics that matches documents that are too short or too repetitive."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_broken(self) -> Column:
        """Return a predicate on the quality metrics that matches documents that count as host failures."""
        return (
            self.rejects()
            | (100 * col("n_symbols") > self.max_symbol_percent * col("n_words"))
            | (100 * col("n_dup_lines") > self.max_dup_line_percent * col("n_lines"))
            | (col("word_chars") > self.max_mean_word_length * col("n_words"))
        )


class BetaPrior(NamedTuple):
    """Beta prior over host failure rates, parameterized by its mean and its effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_counts: DataFrame) -> "BetaPrior":
        """Fit a beta-binomial to the per-host ``host_docs`` and ``host_failures`` by the method of moments.

        The greater the overdispersion across hosts, the weaker the prior.
        """
        n = col("host_docs").cast("double")
        k = col("host_failures").cast("double")
        sums = host_counts.agg(
            count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)
        ).first()
        n_hosts, n_docs, n_failures, sum_sq_docs, weighted_sum_sq_rates = sums
        if not n_hosts:
            return cls(0.0, PRIOR_STRENGTH[1])
        mean = n_failures / n_docs
        bernoulli_var = mean * (1 - mean)
        excess_var = (
            weighted_sum_sq_rates - n_failures * mean - (n_hosts - 1) * bernoulli_var
        )
        max_excess_var = (n_docs - sum_sq_docs / n_docs - (n_hosts - 1)) * bernoulli_var
        strength = (
            max_excess_var / excess_var - 1
            if excess_var > 0 and max_excess_var > 0
            else PRIOR_STRENGTH[1]
        )
        return cls(mean, min(max(strength, PRIOR_STRENGTH[0]), PRIOR_STRENGTH[1]))

    def shrunk_rate(self) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (col("host_failures") + self.mean * self.strength) / (
            col("host_docs") + self.strength
        )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL (scheme optional) or bare name; null if absent."""
    trimmed = trim(source.cast("string"))
    without_path = regexp_replace(
        trimmed, r"(?s)^([^\s/:?#.]++\.[^\s/:?#]++)[/:?#].*", "$1"
    )
    domain = regexp_replace(
        lower(coalesce(try_parse_url(trimmed, lit("HOST")), without_path)),
        r"^www\.",
        "",
    )
    return nullif(domain, lit(""))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. ``key`` must be their primary sort key."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs at least twice.

    Sorting longs that pack each trigram's hash and position eliminates most trigrams. The rest are compared as text.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    packed_keys = transform(
        starts,
        lambda start: shiftleft(xxhash64(*trigram_at(start)), _POSITION_BITS) + start,
    )
    candidates = _filter_duplicate_keys(
        packed_keys, lambda packed_key: shiftright(packed_key, _POSITION_BITS)
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    covered = flatten(
        transform(repeated["start"], lambda start: array(start, start + 1, start + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the counts used by the rules, ``host``, and a ``text_hash`` of text and host.

    Words are split on ASCII whitespace, and blank lines are ignored. All counts are 0 for a null or empty text.
    """
    host = extract_host(col("source"))
    tokenized = select_texts(docs, host.alias("host"), text_hash(host)).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
    }
    return tokenized.select(
        "doc_id",
        *[n.cast("long").alias(name) for name, n in counts.items()],
        "host",
        "text_hash",
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``compute_quality_metrics`` columns, its host's statistics and block status, and ``kept``.

    A document is kept unless the rules reject it (``base_failed``) or its host is blocked (``host_blocked``); a
    value exactly at a threshold passes. ``host_rate`` is the shrunk fraction of ``host_docs`` that violate a rule.
    Null and empty texts count as too short. Rows with a null or blank ``source`` have no host, get null host
    statistics and are evaluated on the document rules only. Duplicate rows are each counted.
    Long texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    rule_flags = {"base_failed": rules.rejects(), "breaks_rule": rules.any_broken()}
    metrics = checkpoint_dataframe(compute_quality_metrics(docs)).withColumns(
        rule_flags
    )
    with_host = metrics.filter("host IS NOT NULL")
    without_host = metrics.filter("host IS NULL")
    host_aggs = {
        "host_docs": (F.sum, lit(1)),
        "host_failures": (F.sum, col("breaks_rule").cast("int")),
    }
    prior = BetaPrior.fit(
        with_host.groupBy("host").agg(
            *[fn(x).alias(name) for name, (fn, x) in host_aggs.items()]
        )
    )
    with_totals = with_group_totals(
        with_host, ["host"], host_aggs, salt_by=("doc_id", "text_hash")
    )
    with_rates = with_totals.withColumn("host_rate", prior.shrunk_rate())
    is_blocked = coalesce(col("host_rate") > rules.max_host_failure_rate, lit(False))
    decision_cols = {
        "host_blocked": is_blocked,
        "kept": ~col("base_failed") & ~is_blocked,
    }
    return with_rates.unionByName(without_host, allowMissingColumns=True).withColumns(
        decision_cols
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with all their original columns."""
    return filter_kept_rows(
        docs, apply_quality_rules(docs, rules), extract_host(col("source"))
    )
