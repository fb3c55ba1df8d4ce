"""Grammar for detecting abusive clauses, composed of five small finite-state transducers over token classes.

The target and threat transducers relabel tokens based on context. The negation and reported-speech transducers
down-weight negated or quoted attacks. The insult transducer emits a match for each remaining attack.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabletree.llm.texts import Words
from tabletree.llm.transducers import Arc, Transducer


class Symbol(IntEnum):
    """Input token classes, followed by the symbols that only transducers emit."""

    OTHER = auto()
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    AIMED_INSULT = auto()
    THREAT = auto()
    MATCH = auto()


# English cue words and punctuation for each token class.
CUES = {
    Symbol.HARM: "beat choke destroy hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "going gonna i'd i'll shall should wanna want we'll will",
    Symbol.TARGET: "he he's her him she she's them they they're u ur you you're your yourself",
    Symbol.NEGATION: "ain't aren't don't isn't neither never nobody not wasn't weren't won't wouldn't",
    Symbol.REPORT: "called claimed claims quoted reported said says shouted told wrote",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", but",
    Symbol.STOP: ". ! ? ;",
}
# A term ending with this wildcard matches any word with the same prefix.
STEM_MARKER = "*"
STEM_LENGTHS = (4, 5, 6, 7)
# Sentinel term for threats. It cannot collide with a real token.
THREAT_TERM = "<threat>"

_ATTACKS = (Symbol.INSULT, Symbol.AIMED_INSULT, Symbol.THREAT)


@dataclass(frozen=True)
class Grammar:
    """Weight multipliers for `aimed`, `negated` and `reported` attacks, and the cue window size (`reach`) in tokens."""

    aimed: float = 1.5
    negated: float = 0.15
    reported: float = 0.25
    reach: int = 4

    def compile(self) -> Transducer:
        """Build the five transducers and compose them into one."""
        specs = [
            (0, _target_transition),
            ((0, 0), _threat_transition),
            (0, _negation_transition),
            ((False, False), _reported_speech_transition),
            (0, _insult_transition),
        ]
        return reduce(
            Transducer.then,
            (
                Transducer.build(start, partial(step, self), Symbol)
                for start, step in specs
            ),
        )


def _target_transition(grammar: Grammar, reach: int, symbol: Symbol) -> Arc:
    """Mark an insult as targeted if it closely follows a target or another targeted insult: "you are a stupid clown"."""
    if symbol == Symbol.INSULT and reach:
        return Arc(grammar.reach, Symbol.AIMED_INSULT)
    return Arc(
        {Symbol.TARGET: grammar.reach, Symbol.STOP: 0}.get(symbol, max(reach - 1, 0)),
        symbol,
    )


def _threat_transition(grammar: Grammar, state: tuple[int, int], symbol: Symbol) -> Arc:
    """Intent, then harm, then a person is a threat: "I will hurt you". The state is how far each of the two reaches."""
    intent_reach, harm_reach = state
    if symbol == Symbol.TARGET and harm_reach:
        return Arc((0, 0), Symbol.THREAT)
    if symbol == Symbol.HARM and intent_reach:
        return Arc((0, grammar.reach - 1), symbol)
    decayed_state = max(intent_reach - 1, 0), max(harm_reach - 1, 0)
    resets = {
        Symbol.INTENT: (grammar.reach, 0),
        Symbol.PAUSE: (0, 0),
        Symbol.STOP: (0, 0),
    }
    return Arc(resets.get(symbol, decayed_state), symbol)


def _negation_transition(grammar: Grammar, reach: int, symbol: Symbol) -> Arc:
    """Down-weight attacks that closely follow a negation: "you are not an idiot"."""
    next_reach = {Symbol.NEGATION: grammar.reach, Symbol.PAUSE: 0, Symbol.STOP: 0}.get(
        symbol, max(reach - 1, 0)
    )
    return Arc(
        next_reach, symbol, grammar.negated if reach and symbol in _ATTACKS else 1.0
    )


def _reported_speech_transition(
    grammar: Grammar, state: tuple[bool, bool], symbol: Symbol
) -> Arc:
    """Down-weight attacks after a reporting verb or inside quotation marks: "he called me an idiot"."""
    after_verb, in_quotes = state
    weight = grammar.reported if any(state) and symbol in _ATTACKS else 1.0
    if symbol == Symbol.STOP or symbol == Symbol.QUOTE and in_quotes:
        return Arc((False, False), symbol)
    return Arc(
        (after_verb or symbol == Symbol.REPORT, in_quotes or symbol == Symbol.QUOTE),
        symbol,
        weight,
    )


def _insult_transition(grammar: Grammar, state: int, symbol: Symbol) -> Arc:
    """Emit a match for every attack, with a higher weight for targeted insults."""
    weight = grammar.aimed if symbol == Symbol.AIMED_INSULT else 1.0
    return Arc(state, Symbol.MATCH if symbol in _ATTACKS else symbol, weight)


class Clause(NamedTuple):
    """A clause's source `row` index, its slice of `tokens`, and its `matches` as (term index, grammar weight) pairs."""

    row: int
    tokens: slice
    matches: list[tuple[int, float]]


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, with one token per other visible character. Newlines become full stops."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "’", "'"), "\n", "."
    )
    words = Words.of(pc.replace_substring_regex(normalized, r"[^\pL\pM\pN' ]", r" \0 "))
    return Words(pc.utf8_trim(words.vocabulary, "'"), words.codes, words.offsets)


def get_term_forms(words: pa.Array) -> list[pa.Array]:
    """Return the terms that can match each word: the word itself and its stems (null if the word is too short)."""
    lengths, forms = pc.utf8_length(words), [words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_MARKER, ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return forms


def find_matching_clauses(
    tokens: Words, terms: Sequence[str], transducer: Transducer
) -> Iterator[Clause]:
    """Yield the clauses in which the grammar detects attacks. If a token matches several `terms`, use the first."""
    lexicon = pa.array(terms, tokens.vocabulary.type)
    term_ids = np.min(
        [
            pc.index_in(form, lexicon).fill_null(len(terms))
            for form in get_term_forms(tokens.vocabulary)
        ],
        axis=0,
    )
    classes = np.where(term_ids < len(terms), Symbol.INSULT, Symbol.OTHER).astype(
        np.int8
    )
    for symbol, cues in CUES.items():
        classes[pc.is_in(tokens.vocabulary, pa.array(cues.split())).to_numpy(False)] = (
            symbol
        )
    symbols = classes[tokens.codes]
    threat_id = terms.index(THREAT_TERM)

    # Every STOP resets the transducer, so only clauses containing an INSULT or HARM token need to be scanned.
    bounds = np.sort(
        np.append(tokens.offsets, np.flatnonzero(symbols == Symbol.STOP) + 1)
    )
    triggers = np.flatnonzero(np.isin(symbols, [Symbol.INSULT, Symbol.HARM]))
    candidates = np.unique(np.searchsorted(bounds, triggers, "right"))
    rows = np.searchsorted(tokens.offsets, bounds[candidates - 1], "right") - 1
    for row, start, end in zip(
        rows.tolist(), bounds[candidates - 1].tolist(), bounds[candidates].tolist()
    ):
        matches = [
            (
                (
                    int(term_ids[tokens.codes[pos]])
                    if symbols[pos] == Symbol.INSULT
                    else threat_id
                ),
                arc.weight,
            )
            for pos, arc in enumerate(
                transducer.path(symbols[start:end].tolist()), start
            )
            if arc.output == Symbol.MATCH
        ]
        if matches:
            yield Clause(row, slice(start, end), matches)
