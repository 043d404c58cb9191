import random
from collections import Counter

from catalogrec.llm import queries
from catalogrec.llm.quality_rules import QualityRule, apply_rules
from tests.llm.support import (
    assert_native_plan,
    collect_by_id,
    documents,
    generate_random_words,
    get_physical_plan,
    read_table_rows,
    add_conflicting_columns,
)


def generate_prose_words(count=60, seed=0):
    return [
        "the" if i % 5 == 0 else word
        for i, word in enumerate(generate_random_words(count, seed))
    ]


def format_as_lines(words, opening="", ending=""):
    lines = (" ".join(words[start : start + 6]) for start in range(0, len(words), 6))
    return "\n".join(opening + line + ending for line in lines)


def words_in_repeats(words):
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    starts = [start for start, window in enumerate(windows) if counts[window] > 1]
    return len({start + offset for start in starts for offset in range(8)})


def test_each_rule_flags_only_its_target_violation(spark):
    words = generate_prose_words()
    failing_texts = {
        "length": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:20]),
        "word_length": " ".join(word if word == "the" else word * 2 for word in words),
        "symbols": " ".join(word if word == "the" else f"#{word}" for word in words),
        "letterless_words": " ".join(
            words + [str(number) for number in range(1000, 1020)]
        ),
        "capitals": " ".join(word if word == "the" else word.upper() for word in words),
        "stop_words": " ".join(generate_random_words(60, seed=1)),
        "repeated_lines": format_as_lines(words, ending="\nmenu"),
        "bullet_lines": format_as_lines(words, opening=" • "),
        "ellipsis_lines": format_as_lines(words, ending="... "),
    }
    docs = documents(
        spark, enumerate([format_as_lines(words), *failing_texts.values()])
    )
    expected = [([], True), *(([name], False) for name in failing_texts)]
    assert collect_by_id(apply_rules(docs), "failed_rules", "kept") == dict(
        enumerate(expected)
    )


def test_words_in_repeated_windows_match_brute_force(spark):
    rng = random.Random(0)
    texts = [rng.choices("ab", k=rng.randint(0, 70)) for _ in range(150)]
    texts += [
        ["a"] * 8,
        ["a"] * 9,
        generate_prose_words(60_000) + generate_prose_words(10),
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    expected = dict(enumerate(map(words_in_repeats, texts)))
    assert collect_by_id(apply_rules(docs), "n_repeat_words") == expected


def test_splits_only_on_ascii_whitespace_and_ignores_duplicate_blank_lines(spark):
    texts = [None, "", " \n\t\n \n", "a\u00a0b\x0b🎵<é>", "x\n\nx\n \nx \n \nx"]
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines")
    expected = [(0, 0, 0, 0)] * 3 + [(2, 7, 2, 0), (4, 4, 0, 2)]
    actual = collect_by_id(apply_rules(documents(spark, enumerate(texts))), *metrics)
    assert actual == dict(enumerate(expected))


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    rules = [QualityRule("few", "n_stop_words", per="n_words", least=25, most=50)]
    docs = documents(
        spark, enumerate(["ja b c d", "ja Ja c d", "ja b c d e", "ja ja c", None])
    )
    kept = collect_by_id(apply_rules(docs, rules, stop_words=["ja"]), "kept")
    assert kept == {0: True, 1: True, 2: False, 3: False, 4: True}
    assert apply_rules(docs, rules=[]).filter("kept").count() == 5


def test_rules_run_without_shuffle_and_overwrite_conflicting_columns(spark):
    text = " ".join(generate_prose_words())
    docs = documents(spark, [(1, text), (1, text), (None, text), (2, None)])
    result = apply_rules(
        add_conflicting_columns(docs, "kept", "n_words", "words", "_fields")
    )
    assert_native_plan(result)
    assert "Exchange" not in get_physical_plan(result)
    passing_rows = result.filter("kept").select("n_words", "words", "_fields").collect()
    assert passing_rows == [(60, "clutter", "clutter")] * 3


def test_rules_agree_with_quality_labels(spark, medium_folder):
    verdicts = collect_by_id(
        queries.rule_verdicts(spark, medium_folder), "base_failed", "kept"
    )
    labels = [
        row
        for row in read_table_rows(medium_folder, "labels")
        if not verdicts[row[0]][0]
    ]
    n_matches = sum(verdicts[doc_id][1] == quality for doc_id, quality, _ in labels)
    assert n_matches >= 0.98 * len(labels)
