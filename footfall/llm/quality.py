"""Rule-based quality filtering, with metrics computed once and reused across policies.

``compute_quality_metrics`` scans each text once and records its metrics and a bitmask of failed
rules. The result is small enough to persist. A versioned ``QualityPolicy`` selects documents from
that bitmask, so evaluating another policy or ablating a rule never rescans the text.

Only built-in Spark functions are used, and computing metrics needs no shuffle. Words are delimited
by ASCII whitespace. Lines are delimited by line feeds, and blank lines are ignored.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import bind_once, quoted, text_or_empty, expand_struct

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Each rule's failure condition, as a SQL predicate over the metrics. A rule's position is its bit
# index in persisted bitmasks, so new rules must be appended.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "digits": "100 * n_digits > 20 * word_chars",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}

# Character sets used by the metrics.
_SYMBOLS = "#*$%&|<>"
_BULLETS = ["-", "*", "•", "‣", "◦", "▪"]
_SENTENCE_ENDS = [".", "!", "?", '"', "'", "”", "»", "。", "！", "？"]


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no ``fatal`` rule and at most ``tolerated`` ``minor`` rules."""

    version: int
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        minor_failures = F.bit_count(failures.bitwiseAND(rule_bitmask(self.minor)))
        return (failures.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


# Published policies are immutable; add a new version instead of editing one.
BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "repeated_lines", "symbols", "few_letters", "shouting"),
    minor=(
        "digits",
        "odd_word_length",
        "bullet_lines",
        "trailing_ellipses",
        "unfinished_lines",
    ),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics and the ``failures`` bitmask. Drop ``text`` before persisting the result.

    A null or empty text has 0 for every metric and fails only ``too_short``.

    Metrics:
        n_words, word_chars: Number of words and their total length in code points.
        n_letters, n_capitals, n_digits, n_symbols: Character counts by class.
        n_lines, n_dup_lines: Number of lines, and of lines that duplicate an earlier one.
        n_bullet_lines, n_ellipsis_lines, n_finished_lines: Number of lines that start with a
            bullet, end with an ellipsis, or end with terminal punctuation.
        n_repeat_words: Number of words covered by a trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    metrics_df = expand_struct(
        expand_struct(docs, bind_once(words, _word_counts)),
        bind_once(lines, _line_counts),
    )
    failure_bits = (
        F.expr(predicate).cast("long") * rule_bitmask([rule])
        for rule, predicate in RULES.items()
    )
    return metrics_df.withColumn("failures", sum(failure_bits))


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and ``policy_version`` for the given policy."""
    policy_columns = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return metrics_df.withColumns(policy_columns)


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with their columns unchanged."""
    nested_df = docs.select("text", F.struct(*map(quoted, docs.columns)).alias("row"))
    return (
        apply_policy(compute_quality_metrics(nested_df), policy)
        .filter("kept")
        .select("row.*")
    )


def ablate_rules(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Measure the effect of removing each rule from a policy. Rules that never fail are omitted.

    Returns ``rule``, the number of documents that ``failed`` it, the documents and words that would
    be regained without it, and bitmasks of the other rules that always (``always_with``) or at
    least once (``ever_with``) fail together with it.
    """
    failure_counts_df = metrics_df.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_bits = F.create_map(
        *(F.lit(value) for rule in RULES for value in (rule, rule_bitmask([rule])))
    )
    failures = F.col("failures")
    other_failures = F.col("failures").bitwiseXOR(F.col("bit"))
    is_regained = (policy.keeps(other_failures) & ~policy.keeps(failures)).cast("long")
    return (
        failure_counts_df.select("*", F.explode(rule_bits).alias("rule", "bit"))
        .filter(failures.bitwiseAND(F.col("bit")) != 0)
        .groupBy("rule")
        .agg(
            F.sum("documents").alias("failed"),
            F.sum(is_regained * F.col("documents")).alias("documents_regained"),
            F.sum(is_regained * F.col("words")).alias("words_regained"),
            F.bit_and(other_failures).alias("always_with"),
            F.bit_or(other_failures).alias("ever_with"),
        )
    )


def compare_policies(
    metrics_df: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count ``documents`` by old and new policy outcome, with the union of their ``failures``."""
    failures = F.col("failures")
    outcomes = old.keeps(failures).alias("kept_before"), new.keeps(failures).alias(
        "kept_after"
    )
    return metrics_df.groupBy(*outcomes).agg(
        F.count("*").alias("documents"), F.bit_or(failures).alias("failures")
    )


def _word_counts(words: Column) -> Column:
    def build_counts(joined: Column, non_letters: Column) -> Column:
        return _struct_of_longs(
            n_words=F.size(words),
            word_chars=F.length(joined),
            n_letters=F.length(joined) - F.length(non_letters),
            n_capitals=_count_characters(joined, r"\p{Lu}"),
            n_digits=_count_characters(non_letters, r"\p{Nd}"),
            n_symbols=_count_characters(non_letters, _SYMBOLS),
            n_repeat_words=_count_repeated_words(words),
        )

    def count_from_joined(joined: Column) -> Column:
        non_letters = F.regexp_replace(joined, r"[\p{L}\p{M}]+", "")
        return bind_once(non_letters, lambda chars: build_counts(joined, chars))

    return bind_once(F.array_join(words, ""), count_from_joined)


def _line_counts(lines: Column) -> Column:
    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.size(
            F.filter(lines, lambda line: predicate(F.btrim(line, F.lit(" \t\v\f\r"))))
        )

    return _struct_of_longs(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_bullet_lines=count_lines(lambda line: F.substring(line, 1, 1).isin(_BULLETS)),
        n_ellipsis_lines=count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        n_finished_lines=count_lines(
            lambda line: F.substring(line, -1, 1).isin(_SENTENCE_ENDS)
        ),
    )


def _count_repeated_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by a repeated n-gram, using sorting to avoid pairwise comparison.

    N-grams are first sorted as longs, with a hash in the high bits and the position in the low
    bits. Only the few that share a hash are then sorted by their text, which makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(ngram_size)]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def add_coverage(acc: Column, start: Column) -> Column:
        new_words = F.least(start + ngram_size - acc["end"], F.lit(ngram_size))
        return _struct_of_longs(words=acc["words"] + new_words, end=start + ngram_size)

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - ngram_size), encode_key)
    candidates = _filter_duplicate_items(keys, lambda key: F.shiftright(key, 32))
    duplicates = _filter_duplicate_items(
        F.transform(candidates, decode_key), lambda ngram: ngram["window"]
    )
    initial = _struct_of_longs(words=F.lit(0), end=F.lit(0))
    num_covered = F.aggregate(F.sort_array(duplicates["start"]), initial, add_coverage)[
        "words"
    ]
    return F.when(F.size(words) > ngram_size, num_covered).otherwise(0)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the array and return the items that share a key with an adjacent item."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key = key(F.get(sorted_items, index - 1))
            next_key = key(F.get(sorted_items, index + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return bind_once(F.sort_array(items), filter_sorted)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _struct_of_longs(**fields: Column) -> Column:
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))
