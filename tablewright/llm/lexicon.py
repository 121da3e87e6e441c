"""Match weighted terms in text that may be obfuscated with homoglyphs or leetspeak."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np

# Maps each Latin letter to the lowercase Cyrillic, Greek and phonetic letters that resemble it in either case.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сς",
    "d": "ԁ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}

# Leetspeak substitutions: the letters that each digit or symbol can represent.
SUBSTITUTES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOLS = {"@": "a", "$": "s", "!": "i"}

# Two occurrences of a term are treated as duplicates if this many characters match on both sides.
CONTEXT_CHARACTERS = 24

_LATIN = {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
_CLOSING_MARK = re.compile(r"!(?!\w)")
_SPACE = ord(" ")


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases and their `weights`. A trailing * makes a term match as a prefix.

    A match is ignored if it is contained in a longer match or in one of the allowlisted `exceptions`.
    `half_density` is the weight per word at which a text scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    half_density: float = 0.007


class Matcher:
    """Aho-Corasick matcher that finds all lexicon terms in a single pass over a text.

    The automaton runs on skeletons, which map confusable characters to the same character. The few
    candidate matches are then verified against the actual spelling, so that "fail" does not match "fall".
    """

    def __init__(self, lexicon: Lexicon):
        terms_by_skeleton = defaultdict(list)
        for term, weight in {
            **lexicon.weights,
            **dict.fromkeys(lexicon.exceptions, 0.0),
        }.items():
            if normalised := spell(term.removesuffix("*")).strip(" ."):
                suffix = "" if term.endswith("*") else " "
                terms_by_skeleton[f" {_symbols_as_letters(normalised)}{suffix}"].append(
                    (normalised, weight)
                )
        self._automaton = ahocorasick.Automaton()
        for skeleton, terms in terms_by_skeleton.items():
            self._automaton.add_word(skeleton, (len(skeleton), terms))
        self._automaton.make_automaton()

    def weigh(self, text: str) -> tuple[float, int]:
        """Return the total weight of the accepted matches and the word count of the text."""
        normalised = spell(f" {text} ")
        skeleton = _symbols_as_spaces(normalised)
        is_space = _to_code_points(skeleton) == _SPACE
        total_weight = sum(
            weight for _, _, weight in self._matches(normalised, skeleton)
        )
        return total_weight, int(np.count_nonzero(is_space[:-1] & ~is_space[1:]))

    def phrases(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield (phrase, context) for each weighted match, once with the previous word and once with the next.

        Phrases never cross a clause boundary.
        """
        normalised = spell(f" {text} ")
        words = _words_only(normalised)
        for start, end, weight in self._matches(
            normalised, _symbols_as_spaces(normalised)
        ):
            if not weight:
                continue
            word_end = words.index(" ", end)
            prev_start = words.rfind(" ", 0, start - 1) + 1
            next_end = words.find(" ", word_end + 1)
            context = words[
                max(start - CONTEXT_CHARACTERS, 0) : word_end + CONTEXT_CHARACTERS
            ]
            if prev_start < start - 1:
                yield words[prev_start:word_end], context
            if next_end > word_end + 1:
                yield words[start:next_end], context

    def _matches(
        self, normalised: str, plain_skeleton: str
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (start, inclusive end, weight) for each outermost match. Whole words include the trailing space."""
        skeletons = [plain_skeleton]
        if any(symbol in normalised for symbol in SYMBOLS):
            skeletons.append(_symbols_as_letters(_CLOSING_MARK.sub(".", normalised)))
        matches = {
            (end - length + 2, -end, weight)
            for skeleton in (skeletons if len(self._automaton) else [])
            for end, (length, terms) in self._automaton.iter(skeleton)
            for term, weight in terms
            if _matches_obfuscated(normalised[end - length + 2 : end + 1], term)
        }
        max_end = -1
        for start, negated_end, weight in sorted(matches):
            if -negated_end > max_end:
                max_end = -negated_end
                yield start, max_end, weight


def spell(text: str) -> str:
    """Normalise and lowercase text, strip invisible characters, collapse spaces and map punctuation to periods."""
    code_points = _normalise_text.convert(
        _to_code_points(unicodedata.normalize("NFKC", text))
    )
    code_points = code_points[code_points != 0]
    is_extra_space = code_points == _SPACE
    is_extra_space[1:] &= is_extra_space[:-1]
    is_extra_space[:1] = False
    return _from_code_points(code_points[~is_extra_space])


def spell_words(text: str) -> str:
    """Normalise text with `spell`, then replace punctuation and symbols with spaces."""
    return _words_only(spell(text))


def _matches_obfuscated(candidate: str, term: str) -> bool:
    """Check if the candidate starts with the term or an obfuscation of it. A plain number is never an obfuscation."""
    if candidate.startswith(term):
        return True
    is_match = all(
        char == expected or expected in _candidate_letters(char)
        for char, expected in zip(candidate, term)
    )
    return is_match and any(map(str.isalpha, candidate))


@cache
def _candidate_letters(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    if not all(map(_is_accent, marks)):
        return character
    return _LATIN.get(base) or SUBSTITUTES.get(base) or SYMBOLS.get(base) or base


def _is_accent(character: str) -> bool:
    return 0x300 <= ord(character) <= 0x36F


def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or _is_accent(character):
        return "\0"
    if category[0] in "LMN" or character in SYMBOLS:
        return character.lower()[0]
    return " " if character.isspace() or character in "-_" else "."


def _skeleton(character: str) -> str:
    return (
        " " if character == "." else _candidate_letters(character)[0].replace("l", "i")
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


class _CharacterMap:
    """Applies a rule to every character using a lazily populated lookup table."""

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule
        self._table = np.full(sys.maxunicode + 1, -1, "<i4")

    def __call__(self, text: str) -> str:
        return _from_code_points(self.convert(_to_code_points(text)))

    def convert(self, code_points: np.ndarray) -> np.ndarray:
        converted = self._table.take(code_points)
        if converted.min(initial=0) >= 0:
            return converted
        for code_point in set(code_points[converted < 0].tolist()):
            self._table[code_point] = ord(self._rule(chr(code_point)))
        return self._table.take(code_points)


_normalise_text = _CharacterMap(_normalise_character)
_words_only = _CharacterMap(
    lambda character: " " if character == "." or character in SYMBOLS else character
)
_symbols_as_letters = _CharacterMap(_skeleton)
_symbols_as_spaces = _CharacterMap(
    lambda character: " " if character in SYMBOLS else _skeleton(character)
)
