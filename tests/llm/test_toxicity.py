"""Tests for grammar-based clause scoring and slur learning. All abusive texts are synthetic."""

from random import Random

import numpy as np
from pyspark.sql.functions import col

from pulsemill.llm.clause_grammar import CASCADE, SCORED_SYMBOLS, Grammar, Symbol
from pulsemill.llm.toxicity import ToxicityModel
from tests.builders import table
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXTS = (
    "You are an idiot.",
    "Idiot, you!",
    "“YOU’RE a ***moron***”",
    "No, you id\u200biot",
    "I will hurt you.",
    "He said hello. You are scum.",
    "It is not late but you are a loser",
    "I said you are an idiot.",
    "Kill yourself.",
    "Just go kill yourself",
)
NON_TOXIC_TEXTS = (
    "You are not an idiot.",
    "You aren't a stupid idiot.",
    "I will never hurt you.",
    "My knees hurt, you know.",
    "We will kill the process.",
    'The witness said "you are an idiot".',
    "She wrote that he will kill you",
    "The Idiot is a novel. You may like it.",
    "I know he said you are an idiot.",
    "Don't hurt yourself.",
    "Did you hurt yourself?",
    "Add the eggs. Beat them until stiff.",
)


def test_scoring_accounts_for_target_negation_and_speaker(spark):
    rows = [(1, text) for text in TOXIC_TEXTS] + [(0, text) for text in NON_TOXIC_TEXTS]
    scored_df = ToxicityModel().score(documents(spark, rows))
    predictions_df = scored_df.select("text", col("toxicity") >= 0.5)
    assert_rows_equal(predictions_df, [(text, bool(label)) for label, text in rows])


def test_reports_toxic_clause_at_end_of_long_text(spark):
    corpus_df = documents(
        spark, [(1, ""), (2, random_text(0, 500_000) + ". You idiot! Fine")]
    )
    scored_df = ToxicityModel().score(
        with_clashing_columns(corpus_df, "toxicity", "matches")
    )
    clauses_by_doc = {
        row["doc_id"]: list(map(tuple, row["toxic_clauses"]))
        for row in scored_df.collect()
    }
    assert clauses_by_doc == {1: [], 2: [("you idiot", 3.0)]}


def test_composed_transducer_matches_sequential_cascade():
    rng, expected = Random(0), []
    alphabet = [
        symbol for symbol in Symbol if symbol < Symbol.INSULT and symbol != Symbol.BREAK
    ]
    clauses = [rng.choices(alphabet, k=rng.randint(1, 12)) for _ in range(3000)]
    for symbols in clauses:
        factors = np.ones(len(symbols))
        for state, transition in CASCADE:
            input_symbols, symbols = symbols, []
            for i, symbol in enumerate(input_symbols):
                state, output, factor = transition(state, symbol)
                symbols.append(output)
                factors[i] *= factor
        expected.extend(factors * np.isin(symbols, SCORED_SYMBOLS))
    clause_ids = np.repeat(range(len(clauses)), [len(clause) for clause in clauses])
    assert np.allclose(
        Grammar.compose().weigh(np.concatenate(clauses), clause_ids), expected
    )


def test_fit_learns_slurs_and_ignores_cooccurring_words(spark):
    rng = Random(1)
    slurs = ["zorg", "vexnok", "grübla", "grüblo", "grüblu"]

    def generate_text(doc_id):
        words = random_text(doc_id, 60).split() + rng.choices(
            slurs, k=3 * (doc_id % 8 == 0)
        )
        return " ".join(rng.sample(words, len(words)))

    rows = [(n, generate_text(n)) for n in range(800)]
    near_duplicates = [
        (-8 * n, f"{rows[0][1]} innocent bystander {n}") for n in range(1, 12)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows[:600] + near_duplicates]
    labels += [(None, 1), (1, None), (8, 0), (9001, 1), (9006, 0), (123_456, 1)]
    corpus_df = with_clashing_columns(
        documents(spark, rows + near_duplicates + EDGE_CASE_ROWS), "toxic"
    )
    model = ToxicityModel.fit(corpus_df, table(spark, LABELS_SCHEMA, labels))
    assert {term[:4] for term in model.slurs} == {"zorg", "vexn", "grüb"}

    held_out = rows[600:] + [(800, f"grüblix {random_text(0, 50)} grüblax, grüblex")]
    filtered_df = model.drop_toxic(
        with_clashing_columns(documents(spark, held_out + EDGE_CASE_ROWS), "toxicity")
    )
    clean_rows = [row for row in held_out if row[0] % 8] + EDGE_CASE_ROWS
    assert_rows_equal(
        filtered_df,
        collect_rows(with_clashing_columns(documents(spark, clean_rows), "toxicity")),
    )


def test_empty_tables_yield_default_model_and_no_scores(spark):
    model = ToxicityModel.fit(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert model == ToxicityModel()
    assert model.score(documents(spark, [])).collect() == []
