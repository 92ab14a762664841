"""The insults and threats in this module are synthetic test data."""

import pyarrow.parquet as pq
import pytest

from rostervault.llm.abuse_grammar import find_abusive_clauses
from rostervault.llm.queries import toxicity_scores
from rostervault.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from rostervault.llm.transducers import Transducer, compose, tabulate
from tests.llm.support import (
    SCHEMAS,
    collect_by_doc_id,
    documents,
    generate_prose,
    read_texts,
    write_corpus,
)
from tests.support import to_multiset, make_df


def read_labels(data_dir):
    return {
        r["doc_id"]: r["toxic"]
        for r in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def test_composition_chains_transducers_and_multiplies_weights():
    doubler = Transducer(0, lambda state, n: [(state, 2 * n, 0.5)])
    sum_mod_3 = Transducer(
        0, lambda s, n: [((s + n) % 3, s, 3.0)], accepts=lambda s: s == 0
    )
    table = tabulate(compose(doubler, sum_mod_3), [1])
    assert [arcs[1] for arcs in table.arcs] == [
        [(1, 0, 1.5)],
        [(2, 2, 1.5)],
        [(0, 1, 1.5)],
    ]
    assert table.accepting == {0}


@pytest.mark.parametrize(
    ("text", "patterns", "is_toxic"),
    [
        ("You are an IDIOT!", ["insult+targeted"], True),
        ("Idiot, all of you", ["insult+targeted"], True),
        ("That was a stupid mistake", ["insult"], False),
        ("You aren’t an idiot.", ["insult+targeted+negated"], False),
        ("She said you are an idiot", ["insult+targeted+reported"], False),
        ('The sign read "you idiot"', ["insult+targeted+reported"], False),
        ("It is not fair, but you moron did it", ["insult+targeted"], True),
        ("I will kill you", ["threat+targeted"], True),
        ("Ich werde dich töten", ["threat+targeted"], True),
        ("I will never hurt you", ["threat+targeted+negated"], False),
        ("This will kill the process", [], False),
        ("Thank you. Stupid weather", ["insult"], False),
        ("You stupid, pathetic loser; you moron", ["insult+targeted"] * 2, True),
    ],
)
def test_clauses_are_weighted_by_pattern(text, patterns, is_toxic):
    model = ToxicityModel()
    clauses = find_abusive_clauses(text, model.insults)
    assert [clause.pattern for clause in clauses] == patterns
    assert (sum(clause.weight for clause in clauses) >= model.midpoint) == is_toxic


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, large_data):
    scores = collect_by_doc_id(toxicity_scores(spark, large_data))
    labels = read_labels(large_data)
    confusion_matrix = to_multiset(
        (toxic, scores[i].predicted)
        for i, toxic in labels.items()
        if scores[i].held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    scores = collect_by_doc_id(toxicity_scores(spark, small_data))
    flipped_labels = [
        (i, toxic ^ scores[i].held_out) for i, toxic in read_labels(small_data).items()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=read_texts(small_data).items(), labels=flipped_labels
    )
    assert collect_by_doc_id(toxicity_scores(spark, corpus_dir)) == scores


def test_learns_insults_without_overfitting_to_duplicated_text(spark):
    toxic_texts = [f"{generate_prose(n, 20)} zork." for n in range(4)]
    toxic_texts += [f"lovely weather zork {n}" for n in range(60)]
    clean_texts = [f"{generate_prose(n, 20)} scum" for n in range(100, 140)] + [
        "lovely weather"
    ]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    labels = make_df(
        spark, [*labels, (None, 1), (0, None), (1, 0), (999, 1)], SCHEMAS["labels"]
    )
    model = fit_toxicity(documents(spark, toxic_texts + clean_texts), labels)
    unseen_df = documents(
        spark,
        [f"{generate_prose(7, 100_000)} Zork", "lovely weather", "pond scum", None],
    )
    assert to_multiset(drop_toxic(unseen_df, model), "doc_id") == to_multiset(
        [(1,), (2,), (3,)]
    )


def test_fit_without_labels_returns_default_model(spark):
    empty_labels_df = make_df(spark, [], SCHEMAS["labels"])
    assert (
        fit_toxicity(documents(spark, ["you idiot"]), empty_labels_df)
        == ToxicityModel()
    )
