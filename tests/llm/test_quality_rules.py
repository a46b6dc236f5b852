"""Tests for text statistics (against a Python reference) and per-host boilerplate removal."""

from collections import Counter
from random import Random

from pulsemill.llm.quality_rules import Boilerplate, LineLimits, check_texts
from tests.comparison import assert_rows_equal
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "clean_text", "n_removed_lines", "depleted")
MAX_THREE_DOCS_LIMITS = LineLimits(max_documents=3, max_host_share=1)


def compute_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_brute_force(spark):
    rng, fragments = Random(2), [
        "a ",
        "a ",
        "a ",
        "a\n",
        "ab ",
        "#é😀\t",
        "\n",
        " \r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += ["x " * 8, "x " * 9, random_text(0, 19), random_text(0, 20)]
    texts += [
        f"{random_text(1, 9)} | {random_text(2, gap_words)} > {random_text(1, 9)}"
        for gap_words in (39, 40)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    corpus_df = with_clashing_columns(documents(spark, rows), "counts", "N_Words")
    checked_df = check_texts(corpus_df)
    assert checked_df.columns[:-6] == corpus_df.columns[:-1]
    expected = [(doc_id, *compute_text_statistics(text)) for doc_id, text in rows]
    assert_rows_equal(checked_df.select("doc_id", *checked_df.columns[-6:]), expected)


def test_removes_frequent_lines_and_flags_depleted_documents(spark, any_limits):
    menu = "Home | About | Page 1"
    bodies = [random_text(n, 40) for n in range(5)]
    cases = [
        (1, f"{menu}\n{bodies[0]}\n\n---\n{menu}", f"{bodies[0]}\n\n---", 2, False),
        (2, f"{bodies[1]}\n---\nHOME - about - page 22", f"{bodies[1]}\n---", 1, False),
        (None, f"{menu}\n---\nshort", "---\nshort", 1, True),
        (4, f"{menu}\n" * 20 + f"---\n{bodies[2]}", f"---\n{bodies[2]}", 20, True),
        (1, bodies[3], bodies[3], 0, False),
        *((10 + n, bodies[4], bodies[4], 0, False) for n in range(9)),
        *((doc_id, text, text or "", 0, False) for doc_id, text in EDGE_CASE_ROWS),
    ]
    other_host_rows = [(20 + n, f"{menu}\n{bodies[n]}") for n in range(3)]
    corpus_df = documents(spark, [case[:2] for case in cases], None).union(
        documents(spark, other_host_rows)
    )
    corpus_df = with_clashing_columns(corpus_df, "host", "depleted")
    cleaned_df = Boilerplate.find(corpus_df, limits=MAX_THREE_DOCS_LIMITS).remove(
        corpus_df
    )
    expected = [(case[0], *case[2:]) for case in cases] + [
        (*row, 0, False) for row in other_host_rows
    ]
    assert_rows_equal(cleaned_df.select(*RESULT_COLUMNS), expected)


def test_host_share_threshold_detects_boilerplate_on_small_hosts(spark):
    def create_host_df(host, num_docs):
        rows = [(n, random_text(n, 30) + "\nfooter" * (n < 5)) for n in range(num_docs)]
        return documents(spark, rows, host)

    corpus_df = create_host_df("small", 249).union(create_host_df("large", 250))
    cleaned_df = Boilerplate.find(corpus_df).remove(corpus_df)
    assert_rows_equal(
        cleaned_df.groupBy("source").sum("n_removed_lines"),
        [("small", 5), ("large", 0)],
    )


def test_empty_input_returns_no_rows(spark):
    corpus_df = documents(spark, [])
    assert Boilerplate.find(corpus_df).remove(check_texts(corpus_df)).isEmpty()
