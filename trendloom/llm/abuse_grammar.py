"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps the words of a clause to symbols. Five small transducers then detect insults and
threats, upweight those aimed at a person, and downweight those in negated or reported speech.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from enum import IntEnum
from functools import reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.llm.columns import find_matches, let, record, scan
from trendloom.llm.transducers import Arc, Transducer


class Symbol(IntEnum):
    """The role of a word in a clause. ``ATTACK`` is emitted only by the transducers."""

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    TARGET = 3
    NEGATION = 4
    REPORT = 5
    CONTRAST = 6
    ATTACK = 7


Lexicon = Mapping[Symbol, Sequence[str]]

# Common words for each symbol, with English, German, French and Spanish on separate lines.
SEED_LEXICON: Lexicon = {
    Symbol.INSULT: """
        bastard clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron
        morons pathetic scum stupid trash ugly useless vermin worthless
        abschaum dumm dummkopf trottel versager widerlich
        abruti connard crétin débile imbécile minable ordure
        asqueroso escoria estúpido gilipollas idiota imbécil inútil
        """.split(),
    Symbol.VIOLENCE: """
        destroy hurt kill murder punch shoot stab strangle
        erschieße erwürge töte
        frappez tuez
        golpearé mataré
        """.split(),
    Symbol.TARGET: """
        he her him she them they you you're your yourself
        dich dir euch ihr
        toi tu vous
        tú usted ustedes vosotros
        """.split(),
    Symbol.NEGATION: """
        aren't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht niemals
        aucun jamais pas
        jamás nadie nunca
        """.split(),
    Symbol.REPORT: """
        alleged called claimed quoted reported said says shouted wrote
        behauptete nannte sagte schrieb
        déclaré dit écrit traité
        dijo escribió llamó
        """.split(),
    Symbol.CONTRAST: """
        but however yet
        aber sondern
        mais pourtant
        pero sino
        """.split(),
}

_CLAUSE_END = r"[.!?;\n]"
_WORD = r"\p{L}+(?:'(?:t|re)(?!\p{L}))?"


def insult_transducer(consecutive_weight: float = 1.5) -> Transducer:
    """Build a transducer that tags insults as attacks, upweighting consecutive insults."""

    def step(follows_insult: bool, symbol: int) -> Arc:
        if symbol != Symbol.INSULT:
            return False, symbol, 1.0
        return True, Symbol.ATTACK, consecutive_weight if follows_insult else 1.0

    return Transducer(False, step)


def threat_transducer(weight: float = 4.0, reach: int = 3) -> Transducer:
    """Build a transducer that detects threats.

    It emits an attack only when a target follows a violent verb within ``reach`` words.
    """

    def step(words_left: int, symbol: int) -> Arc:
        if symbol == Symbol.VIOLENCE:
            return reach, symbol, 1.0
        if symbol == Symbol.TARGET and words_left:
            return 0, Symbol.ATTACK, weight
        return max(words_left - 1, 0), symbol, 1.0

    return Transducer(0, step)


def scope_transducer(cue: Symbol, factor: float, reach: float) -> Transducer:
    """Build a transducer that scales the weight of attacks following ``cue`` by ``factor``.

    The scope ends at a ``CONTRAST`` symbol or after ``reach`` words tagged ``OTHER``.
    """

    def step(words_left: float, symbol: int) -> Arc:
        if symbol == cue:
            return reach, symbol, 1.0
        if symbol == Symbol.CONTRAST:
            return 0, symbol, 1.0
        if symbol == Symbol.OTHER:
            return max(words_left - 1, 0), symbol, 1.0
        return (
            words_left,
            symbol,
            factor if words_left and symbol == Symbol.ATTACK else 1.0,
        )

    return Transducer(0, step)


GRAMMAR = reduce(
    Transducer.then,
    [
        insult_transducer(),
        threat_transducer(),
        scope_transducer(Symbol.TARGET, factor=2.5, reach=5),
        scope_transducer(Symbol.NEGATION, factor=0.05, reach=3),
        scope_transducer(Symbol.REPORT, factor=0.05, reach=float("inf")),
    ],
)


def tokenize_clause(clause: Column) -> Column:
    """Split a clause into words, keeping contractions such as "don't" and "you're" intact."""
    return F.regexp_extract_all(clause, F.lit(_WORD), 0)


def find_abusive_clauses(
    text: Column, lexicon: Lexicon, insult_stems: Sequence[str] = ()
) -> Column:
    """Return each lowercased ``clause`` that matches the grammar, with its ``weight``.

    A word that starts with one of ``insult_stems`` counts as an insult regardless of its suffix.
    ``listed_weight`` excludes these stem matches, and ``stem_starts`` holds their text offsets.
    No arc can score without an insult or a violent verb, so clauses with neither are skipped.
    """
    stem_pattern = _build_alternation(insult_stems)
    lexicon_pattern = _build_alternation(
        [*lexicon[Symbol.INSULT], *lexicon[Symbol.VIOLENCE]]
    )
    trigger = rf"(?<!\p{{L}})(?:{lexicon_pattern}(?!\p{{L}})|{stem_pattern})"

    def lookup_symbol(word: Column) -> Column:
        cases = (
            F.when(word.isin(*words), int(symbol)) for symbol, words in lexicon.items()
        )
        return F.coalesce(*cases, F.lit(int(Symbol.OTHER)))

    def tag_stem_match(word: Column, symbol: Column) -> Column:
        is_stem_match = (symbol == int(Symbol.OTHER)) & word.rlike(f"^{stem_pattern}")
        return F.when(is_stem_match, int(Symbol.INSULT)).otherwise(symbol)

    def tag_with_and_without_stems(words: Column) -> Column:
        return let(
            F.transform(words, lookup_symbol),
            lambda symbols: F.array(
                F.zip_with(words, symbols, tag_stem_match), symbols
            ),
        )

    def score_clause(clause: Column, offset: Column) -> Column:
        sequences = let(
            tokenize_clause(F.translate(clause, "’", "'")), tag_with_and_without_stems
        )
        stem_matches = find_matches(clause, rf"(?<!\p{{L}}){stem_pattern}")
        return let(
            F.transform(
                sequences,
                lambda seq: GRAMMAR.total_weight(seq, [*Symbol], Symbol.ATTACK),
            ),
            lambda weights: record(
                clause=F.trim(clause),
                weight=weights[0],
                listed_weight=weights[1],
                stem_starts=F.transform(
                    stem_matches, lambda match: offset + match["start"]
                ),
            ),
        )

    def score_candidate_clauses(clauses: Column) -> Column:
        return let(
            scan(
                clauses, F.lit(0), lambda offset, clause: offset + F.length(clause) + 1
            ),
            lambda offsets: F.transform(
                clauses,
                lambda clause, i: F.when(
                    clause.rlike(trigger), score_clause(clause, offsets[i])
                ),
            ),
        )

    candidate_text = let(
        F.lower(text),
        lambda lowered: F.when(lowered.rlike(trigger), lowered).otherwise(""),
    )
    scored_clauses = let(F.split(candidate_text, _CLAUSE_END), score_candidate_clauses)
    return F.filter(scored_clauses, lambda match: match["weight"] > 0)


def _build_alternation(words: Iterable[str]) -> str:
    """Build a regex alternation of the words, grouped by first letter so mismatches fail fast."""
    branches = (
        f"{re.escape(letter)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for letter, group in groupby(sorted(words), key=lambda word: word[0])
    )
    return f"(?:{'|'.join(branches) or '(?!)'})"
