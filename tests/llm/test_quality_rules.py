from collections import Counter
from random import Random

from pyspark.sql import functions as F

from swaptally.llm import plain_sql, quality_rules
from swaptally.llm.quality_rules import (
    RULES,
    RuleEstimate,
    QualityRule,
    first_failed_rule,
    evaluate_on_text,
    order_rules,
)
from swaptally.llm.queries import quality_verdicts
from tests.builders import create_df, values
from tests.comparison import (
    assert_same_rows,
    connect,
    get_physical_plan,
    fetch_sql_records,
)
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    collect_by_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_metrics_match_sql_and_verdicts_match_labels(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    rows = collect_by_id(result_df)
    expected = connect(sample_dir).sql(plain_sql.QUALITY_METRICS_SQL).fetchall()
    assert_same_rows((row[:-1] for row in rows.values()), expected)
    for label in fetch_sql_records(sample_dir, "FROM labels"):
        row = rows[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "InArrow", "Exchange")
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng, fragments = Random(6), ["a", "A", "b#", "c", " ", " ", " ", "\n", "\r\n"]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "a b c x a b c", "a\n \n \na\na \n"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    rows = collect_by_id(
        quality_rules.evaluate_quality(
            with_conflicting_columns(documents(spark, texts))
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert row[1:6] == compute_reference_metrics(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_each_rule_rejects_its_target_defect(spark):
    # Synthetic texts, each deliberately corrupted to fail one rule.
    clean_text = generate_random_text(1, 50)
    failing_texts = {
        "few_words": generate_random_text(1, 49),
        "repeated_phrases": f"{generate_random_text(1, 30)} {generate_random_text(1, 30)}",
        "repeated_lines": "\n".join([clean_text, *["menu"] * 4]),
        "symbols": clean_text.replace(" ", " #"),
        "word_length": " ".join(word * 4 for word in clean_text.split()),
        "capitals": clean_text.upper(),
        "few_letters": generate_random_text(1, 50, "0123456789a"),
    }
    docs_df = documents(spark, [*failing_texts.values(), clean_text])
    for rules in (RULES, RULES[::-1]):
        result_df = docs_df.withColumn(
            "by", evaluate_on_text(lambda text: first_failed_rule(rules, text))
        )
        assert values(result_df, "doc_id", "by") == list(
            enumerate([*failing_texts, None])
        )


def test_rules_are_ordered_by_rejections_per_second():
    cheap, selective, slow, noop, slow_noop = (
        QualityRule(name, F.lit) for name in "abcde"
    )
    stats = [
        (slow_noop, 0, 2),
        (slow, 0.9, 9),
        (noop, 0, 1),
        (selective, 0.4, 2),
        (cheap, 0.1, 0.2),
    ]
    assert order_rules([RuleEstimate(*row) for row in stats]) == [
        cheap,
        selective,
        slow,
        noop,
        slow_noop,
    ]


def test_estimate_rules_measures_cost_and_rejection_rate(spark):
    def expensive_predicate(text):
        return F.exists(F.sequence(F.lit(0), text.n_words * 60_000), lambda x: x < 0)

    rules = [
        QualityRule("laborious", expensive_predicate),
        QualityRule("short", lambda text: text.n_words < 6),
    ]
    docs_df = documents(
        spark, [generate_random_text(seed, seed % 10 + 1) for seed in range(200)]
    )
    expensive, selective = quality_rules.estimate_rules(docs_df, rules)
    assert (expensive.rejected, selective.rejected) == (
        0,
        0.5,
    ) and expensive.seconds > selective.seconds


def test_rules_short_circuit_after_first_failure(spark):
    rules = [QualityRule("all", lambda text: text.n_words >= 0)]
    rules.append(QualityRule("fatal", lambda text: F.raise_error(text.text).isNull()))
    result_df = documents(spark, ["a"]).withColumn(
        "by", evaluate_on_text(lambda t: first_failed_rule(rules, t))
    )
    assert values(result_df, "by") == [("all",)]


def test_filter_preserves_passing_rows_and_handles_empty_input(spark):
    passing_rows = [(None, generate_random_text(1), None, None)] * 2 + [
        (2, EDGE_CASE_TEXTS[-1], "xx", "web")
    ]
    failing_rows = [(3, text, "xx", "web") for text in EDGE_CASE_TEXTS[:-1]]
    docs_df = with_conflicting_columns(
        create_df(spark, passing_rows + failing_rows, DOCUMENTS_SCHEMA)
    )
    expected_df = with_conflicting_columns(
        create_df(spark, passing_rows, DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(
        quality_rules.drop_low_quality(docs_df)
    ) == collect_sorted_rows(expected_df)
    assert quality_rules.apply_rules(documents(spark, [])).isEmpty()
