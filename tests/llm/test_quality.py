"""Test quality metrics against a pure-Python reference, and filter policies against labels."""

import random
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from footfall.llm import quality, queries
from footfall.llm.corpus import read_documents
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    collect_in_order,
    get_executed_plan,
    generate_text,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_python_reference(spark, rows):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "A ",
        "😀 ",
        "#",
        "\n",
        "\r\n",
        " ",
        " ",
    ]
    rows = rows + [
        Doc(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(600)
    ]
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, rows, clashing=True)
    )
    for row, doc in zip(collect_in_order(metrics_df), rows, strict=True):
        expected = compute_expected_metrics(doc.text)
        assert {name: row[name] for name in expected} == expected
    assert not any(
        node in get_executed_plan(metrics_df)
        for node in ("Exchange", "EvalPython", "Arrow")
    )


def test_each_rule_violation_sets_its_failure_bit(spark):
    clean_text = generate_text(1, 200)
    texts_by_rule = {
        "too_short": None,
        "repeated_phrases": " ".join([generate_text(2, 15)] * 5) + ".",
        "repeated_lines": clean_text + "\nok." * 20,
        "symbols": clean_text.replace(" ", " | ", 50),
        "shouting": clean_text.upper(),
        "digits": clean_text.replace(" ", "123 "),
        "bullet_lines": "-" + clean_text.replace("\n", "\n-"),
        "trailing_ellipses": clean_text.replace(".", "..."),
        "unfinished_lines": clean_text.replace(".", ""),
    }
    docs = make_documents_df(
        spark, [Doc(1, text) for text in [clean_text, *texts_by_rule.values()]]
    )
    result = collect_in_order(
        quality.apply_policy(quality.compute_quality_metrics(docs))
    )
    assert [row.failures for row in result] == [
        0,
        *(quality.rule_bitmask([rule]) for rule in texts_by_rule),
    ]
    assert [row.kept for row in result] == [True] + [False] * 5 + [True] * 4


def test_ablation_matches_rerunning_policy_without_rule(spark, sample_dir):
    metrics_df = (
        quality.compute_quality_metrics(read_documents(spark, sample_dir))
        .drop("text")
        .cache()
    )
    policy = quality.CURRENT_POLICY

    def count_kept(policy):
        return quality.apply_policy(metrics_df, policy).filter("kept").count()

    ablations = quality.ablate_rules(metrics_df).collect()
    assert sum(row.documents_regained > 0 for row in ablations) >= 2
    for row in ablations:
        fatal = set(policy.fatal) - {row.rule}
        minor = set(policy.minor) - {row.rule}
        ablated_policy = replace(policy, fatal=fatal, minor=minor)
        assert row.documents_regained == count_kept(ablated_policy) - count_kept(policy)
    comparison_df = quality.compare_policies(metrics_df, quality.BASE_POLICY, policy)
    newly_dropped = comparison_df.filter("kept_before AND NOT kept_after").first()
    assert newly_dropped.documents == count_kept(quality.BASE_POLICY) - count_kept(
        policy
    )


def test_filter_decisions_match_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_df = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").cache()
    )
    assert labeled_df.filter("base_failed AND kept").count() == 0
    matches_label = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    assert (
        labeled_df.filter("n_words >= 50").agg(F.avg(matches_label)).first()[0] > 0.99
    )


def test_filtering_leaves_rows_unchanged(docs, no_docs):
    filtered_df = quality.filter_by_quality(docs)
    assert collect_in_order(filtered_df) == [
        row for row in collect_in_order(docs) if row.number in {*range(7), 8, 22}
    ]
    assert quality.filter_by_quality(no_docs).collect() == []
    assert (
        quality.ablate_rules(quality.compute_quality_metrics(no_docs)).collect() == []
    )
