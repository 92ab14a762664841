"""Weighted finite-state grammar for detecting abusive clauses.

Each clause is mapped to a sequence of word classes and run through five composed transducers. The
first two select one word as the clause's attack (an insult or threat), and the rest tag and weight
it based on context. "You are an idiot" therefore scores higher than "you are not an idiot" or
"she said you are an idiot", and "kill the process" does not match.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from rostervault.llm.transducers import Arc, ArcTable, Transducer, compose, tabulate

# Letters plus an optional English negation suffix ("'t"), in both Spark and Python regex syntax.
SPARK_WORD_PATTERN = r"[\p{L}\p{Nl}\p{No}]+(?:['’]t\b)?"
_WORD = re.compile(r"[^\W\d_]+(?:['’]t\b)?")
_WORD_OR_QUOTE = re.compile(rf'{_WORD.pattern}|["“”„«»]')
_CLAUSE = re.compile(r"[^.!?;\n]+")

# A lexicon term of STEM_LENGTH letters plus STEM_MARK matches any longer word with that prefix.
STEM_LENGTH = 5
STEM_MARK = "*"

# Common English insults. Insults from other languages and communities are learned from labels.
COMMON_INSULTS = """
    asshole assholes bastard bastards bitch cretin disgusting dumbass idiot idiots imbecile
    loser losers moron morons pathetic scum scumbag stupid worthless
""".split()

# Closed word classes for English, German, French and Spanish.
_CLASS_WORDS = {
    "violence": "kill murder strangle shoot hurt töten umbringen tuer frapper matar golpear",
    "intent": "will ll shall gonna going werde werden vais allons voy vamos",
    "target": "you your yourself yourselves him her them dich dir euch toi vous tú eres usted",
    "negation": """not never nobody isn't aren't wasn't don't doesn't won't wouldn't
        nicht kein keine nie pas jamais no nunca""",
    "report": """said says wrote writes called calls claimed told shouted quoted according
        sagte schrieb nannte dit écrit selon dijo escribió según""",
    "contrast": "but however aber sondern mais pero sino",
    "quote": '" “ ” „ « »',
}
_WORD_TO_CLASS = {
    spelling: name
    for name, words in _CLASS_WORDS.items()
    for word in words.split()
    for spelling in (word, word.replace("'", "’"))
}

_INSULT_WEIGHT = 0.6
_THREAT_WEIGHT = 1.0
_BARE_VIOLENCE_WEIGHT = 0.25
_TARGETED, _NEGATED, _REPORTED = 3.0, 0.15, 0.3
# Scope, in words, of intent, target and negation cues.
_INTENT_REACH = 3
_TARGET_REACH = 5
_NEGATION_REACH = 3

# A word class, or the tags of the clause's attack.
Symbol = str | tuple[str, ...]


class Clause(NamedTuple):
    start: int
    end: int
    pattern: str
    weight: float


def find_abusive_clauses(text: str, insults: Mapping[str, float]) -> list[Clause]:
    """Return the clauses the grammar accepts. ``insults`` maps words and stems to weights."""
    words = set(_WORD.findall(text.lower()))
    weights = {
        word: weight
        for word in words
        if (weight := insults.get(word))
        or (
            len(word) > STEM_LENGTH
            and (weight := insults.get(word[:STEM_LENGTH] + STEM_MARK))
        )
    }
    attacks = weights.keys() | words.intersection(_CLASS_WORDS["violence"].split())
    abusive_clauses = []
    for clause in _CLAUSE.finditer(text) if attacks else ():
        tokens = _WORD_OR_QUOTE.findall(clause[0].lower())
        if not attacks.isdisjoint(tokens) and (
            best_path := _viterbi_best_path(tokens, weights)
        ):
            weight, tags = best_path
            abusive_clauses.append(Clause(*clause.span(), "+".join(tags), weight))
    return abusive_clauses


def _viterbi_best_path(
    tokens: Sequence[str], insults: Mapping[str, float]
) -> tuple[float, tuple[str, ...]] | None:
    """Return the weight and attack tags of the best accepting path, using Viterbi decoding."""
    grammar, paths = _build_grammar(), {0: (1.0, ())}
    for token in tokens:
        symbol = "insult" if token in insults else _WORD_TO_CLASS.get(token, "word")
        next_paths = {}
        for state, (weight, tags) in paths.items():
            for next_state, output_symbol, arc_weight in grammar.arcs[state][symbol]:
                if _is_attack(output_symbol):
                    path = weight * arc_weight * insults.get(token, 1.0), output_symbol
                else:
                    path = weight * arc_weight, tags
                if next_state not in next_paths or path > next_paths[next_state]:
                    next_paths[next_state] = path
        paths = next_paths
    return max(
        (path for state, path in paths.items() if state in grammar.accepting),
        default=None,
    )


@cache
def _build_grammar() -> ArcTable:
    grammar = compose(
        Transducer(False, _insult_arcs),
        Transducer((0, False), _threat_arcs, accepts=lambda state: state[1]),
        Transducer((0, 0), _target_arcs, accepts=lambda state: not state[1]),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _reported_speech_arcs),
    )
    return tabulate(grammar, ["word", "insult", *_CLASS_WORDS])


def _is_attack(symbol: Symbol) -> bool:
    return isinstance(symbol, tuple)


def _update_cue_scope(remaining: int, symbol: Symbol, cue: str, max_scope: int) -> int:
    """Return the number of words left in a cue's scope after consuming ``symbol``."""
    if symbol == cue:
        return max_scope
    return 0 if symbol == "contrast" else max(remaining - 1, 0)


def _insult_arcs(chosen: bool, symbol: Symbol) -> Iterator[Arc]:
    """Yield arcs that optionally select one insult as the attack."""
    yield chosen, symbol, 1.0
    if symbol == "insult" and not chosen:
        yield True, ("insult",), _INSULT_WEIGHT


def _threat_arcs(state: tuple[int, bool], symbol: Symbol) -> Iterator[Arc]:
    """Yield arcs that may select a violent verb instead. Accepted paths have exactly one attack."""
    intent_scope, chosen = state
    if _is_attack(symbol):
        if not chosen:
            yield (0, True), symbol, 1.0
        return
    yield (
        _update_cue_scope(intent_scope, symbol, "intent", _INTENT_REACH),
        chosen,
    ), symbol, 1.0
    if symbol == "violence" and not chosen:
        yield (0, True), ("threat",), (
            _THREAT_WEIGHT if intent_scope else _BARE_VIOLENCE_WEIGHT
        )


def _target_arcs(state: tuple[int, int], symbol: Symbol) -> Iterator[Arc]:
    """Yield arcs that upweight an attack with a person mentioned nearby. Threats require one."""
    target_scope, lookahead = state
    if _is_attack(symbol):
        yield (0, 0 if target_scope else _TARGET_REACH), (
            *symbol,
            "targeted",
        ), _TARGETED
        if "threat" not in symbol:
            yield (0, 0), symbol, 1.0
    elif symbol == "target" or not lookahead:
        yield (
            _update_cue_scope(target_scope, symbol, "target", _TARGET_REACH),
            0,
        ), symbol, 1.0
    elif remaining := _update_cue_scope(lookahead, symbol, "target", _TARGET_REACH):
        yield (0, remaining), symbol, 1.0


def _negation_arcs(scope: int, symbol: Symbol) -> Iterator[Arc]:
    """Yield arcs that downweight an attack within the scope of a preceding negation."""
    if _is_attack(symbol) and scope:
        yield 0, (*symbol, "negated"), _NEGATED
    else:
        yield _update_cue_scope(scope, symbol, "negation", _NEGATION_REACH), symbol, 1.0


def _reported_speech_arcs(state: tuple[bool, bool], symbol: Symbol) -> Iterator[Arc]:
    """Yield arcs that downweight an attack after a reporting verb or inside quotation marks."""
    is_reported, in_quotes = state
    if _is_attack(symbol) and (is_reported or in_quotes):
        yield state, (*symbol, "reported"), _REPORTED
    else:
        is_reported = symbol == "report" or (is_reported and symbol != "contrast")
        yield (is_reported, in_quotes != (symbol == "quote")), symbol, 1.0
