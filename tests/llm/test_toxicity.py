"""The insults and their obfuscated spellings are synthetic test data."""

from __future__ import annotations

import re
import unicodedata
from itertools import product
from random import Random

import pytest

from tablewright.llm.lexicon import Lexicon, Matcher
from tablewright.llm.toxicity import (
    LENGTH_PRIOR,
    THRESHOLD,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.support import documents, generate_text
from tests.support import collect_by_key, get_executed_plan, create_df, values

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "loser": 0.5,
        "trash": 0.25,
        "ass*": 0.125,
        "total idiot": 4.0,
        "bête": 2.0,
    },
    exceptions=["trash can", "assum*"],
)


@pytest.mark.parametrize(
    "text, weight",
    [
        ("you IDIOT!", 1),
        ("idiot idiot,idiot", 3),
        ("1d10t", 1),
        ("!d!ot", 1),
        ("1o5er", 0.5),
        ("lo$er!", 0.5),
        ("loser$$$ @idiot", 1.5),
        ("tr@sh", 0.25),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t",
            1,
        ),
        ("ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 ídíót", 3),
        ("id\N{ZERO WIDTH SPACE}iot", 1),
        ("idiotic closer ioser", 0),
        ("the Trash\n  can is trash", 0.25),
        ("trash. Can you go?", 0.25),
        ("tr4sh-c4n", 0),
        ("asses assumed a55", 0.25),
        ("room 455", 0),
        ("a total idiot", 4),
        ("BÊTE bete", 2),
        ("", 0),
    ],
)
def test_matches_obfuscated_terms_and_respects_word_boundaries_and_exceptions(
    text, weight
):
    assert Matcher(LEXICON).weigh(text)[0] == weight


def test_automaton_matches_per_word_lookup():
    rng = Random(0)
    weights = {word: rng.randint(1, 9) for word in generate_text(rng, 300).split()}
    matcher = Matcher(Lexicon(weights))
    for _ in range(50):
        text = re.sub(
            " ",
            lambda _: rng.choice([" ", ", ", "\n", "... "]),
            generate_text(rng, 200),
        ).title()
        words = re.findall("[a-z]+", text.lower())
        assert matcher.weigh(text) == (
            sum(weights.get(word, 0) for word in words),
            len(words),
        )


# Leetspeak and homoglyph substitutes for each letter in the texts below.
CHAR_SUBSTITUTIONS = {
    "a": "4@аά",
    "e": "3еé",
    "i": "1іí",
    "l": "1ł",
    "o": "0оο",
    "s": "5$ѕ",
    "t": "7т",
}


def reference_toxicity_score(text: str, lexicon: Lexicon) -> float:
    normalized = (
        unicodedata.normalize("NFKC", text).replace("\N{ZERO WIDTH SPACE}", "").lower()
    )
    normalized = re.sub(r"[\s-]+", " ", f" {normalized} ")
    matches = {}
    for term, weight in [
        *lexicon.weights.items(),
        *((term, 0) for term in lexicon.exceptions),
    ]:
        term_text, is_stem = term.removesuffix("*"), term.endswith("*")
        for start, separators in product(
            range(1, len(normalized) - len(term_text)), (" ,.", " ,.@$")
        ):
            end = start + len(term_text)
            candidate = normalized[start:end]
            chars_match = all(
                char == term_char
                or (
                    char in CHAR_SUBSTITUTIONS.get(term_char, "")
                    and char not in separators
                )
                for char, term_char in zip(candidate, term_text)
            )
            if (
                chars_match
                and any(map(str.isalpha, candidate))
                and normalized[start - 1] in separators
                and (is_stem or normalized[end] in separators)
            ):
                span = start, end + (not is_stem)
                matches[span] = min(weight, matches.get(span, weight))
    return sum(
        weight
        for span, weight in matches.items()
        if not any(
            other != span and other[0] <= span[0] and span[1] <= other[1]
            for other in matches
        )
    )


def test_weights_match_brute_force_with_obfuscation_stems_overlaps_and_exceptions():
    rng = Random(0)
    words = [
        "sail",
        "sall",
        "salt",
        "salty",
        "toes",
        "toe",
        "list",
        "lost",
        "ass",
        "asset",
        "oil",
        "tile",
    ]

    def generate_term() -> str:
        return " ".join(rng.choices(words, k=rng.choice([1, 1, 2, 2, 3]))) + rng.choice(
            ["", "", "*"]
        )

    def obfuscate(letter: str) -> str:
        fullwidth = chr(ord(letter) + 0xFEE0)
        with_zero_width_space = letter + "\N{ZERO WIDTH SPACE}"
        return rng.choice(
            [
                *letter * 6,
                letter.upper(),
                fullwidth,
                with_zero_width_space,
                *CHAR_SUBSTITUTIONS.get(letter, ""),
            ]
        )

    for _ in range(150):
        lexicon = Lexicon(
            {generate_term(): 2**i for i in range(10)},
            [generate_term() for _ in range(4)],
        )
        separators = rng.choices([*" " * 8, "-", "\n ", ", ", "."], k=40)
        text = "".join(
            "".join(map(obfuscate, rng.choice(words))) + separator
            for separator in separators
        )
        assert Matcher(lexicon).weigh(text)[0] == reference_toxicity_score(
            text, lexicon
        )


def test_score_depends_on_weight_density_over_full_text(spark):
    filler = generate_text(Random(0), 50_000)
    docs = documents(spark, ["an idiot", f"{filler} idiot", "a kind word", None])
    scored_df = score_toxicity(docs, LEXICON)

    def expected_score(word_count: int) -> float:
        return pytest.approx(
            1 - 0.5 ** (1 / (word_count + LENGTH_PRIOR) / LEXICON.half_density)
        )

    assert collect_by_key(scored_df, "doc_id", "score") == {
        0: expected_score(2),
        1: expected_score(50_001),
        2: 0,
        3: 0,
    }
    assert "Exchange" not in get_executed_plan(scored_df)
    assert values(drop_toxic(docs, LEXICON), "doc_id") == [1, 2, 3]


def test_learns_words_stems_and_exceptions_without_bias_from_duplicates(spark):
    rng = Random(0)

    def make_text(*terms: str) -> str:
        return " ".join(f"{generate_text(rng, 30)} {term}" for term in [*terms, ""])

    toxic_texts = [
        make_text("wretch", f"snarl{letter}", "wretch")
        for letter in "abcdefghijklmnopqrstuvw"
    ]
    duplicate_texts = [make_text("wretch", "bystander") + " end"] * 15
    clean_texts = [make_text("snarlproof" if i < 3 else "") for i in range(400)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts + duplicate_texts)))
        for doc_id in range(len(toxic_texts + duplicate_texts + clean_texts))
    ]

    lexicon = learn_lexicon(
        documents(spark, toxic_texts + duplicate_texts + clean_texts),
        create_df(spark, "doc_id long, toxic int", labels),
    )

    assert "wretch" in lexicon.weights and "bystander" not in lexicon.weights
    assert list(lexicon.exceptions) == ["snarlproof"]
    holdout_df = documents(
        spark,
        [
            make_text("wr3tch", "WRETCH"),
            make_text("snarlx", "snarly"),
            make_text("snarlproof", "bystander"),
        ],
    )
    assert values(
        score_toxicity(holdout_df, lexicon).filter(f"score >= {THRESHOLD}"), "doc_id"
    ) == [0, 1]


@pytest.mark.parametrize(
    "text, phrases",
    [
        ("The IDIOT left", ["the idiot", "idiot left"]),
        ("idiot", []),
        ("Well, idiot! Go", []),
        ("two asses bray", ["two asses", "asses bray"]),
        ("a total idiot", ["a total idiot"]),
        ("the trash can fell", []),
    ],
)
def test_phrases_extend_match_to_adjacent_words_within_clause(text, phrases):
    assert [phrase for phrase, _ in Matcher(LEXICON).phrases(text)] == phrases


def test_learns_phrase_exceptions_from_clean_texts_but_not_mislabeled_duplicates(spark):
    rng = Random(1)

    def make_text(*terms: str) -> str:
        return " ".join(f"{generate_text(rng, 30)} {term}" for term in [*terms, ""])

    toxic_texts = [make_text("wretch", "wretch", "wretch") for _ in range(30)]
    clean_texts = [make_text("wretch flower" if i < 6 else "") for i in range(400)] + [
        make_text("utter wretch")
    ] * 5
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]

    lexicon = learn_lexicon(
        documents(spark, toxic_texts + clean_texts),
        create_df(spark, "doc_id long, toxic int", labels),
    )

    assert list(lexicon.exceptions) == ["wretch flower"]
    holdout_df = documents(
        spark,
        [
            make_text("Wretch-flower", "wr3tch flower"),
            make_text("utter wretch", "wretch. Flower"),
        ],
    )
    scores = collect_by_key(score_toxicity(holdout_df, lexicon), "doc_id", "score")
    assert scores[0] == 0 and scores[1] >= THRESHOLD


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0), (2, 0), (2, 1)]])
def test_lexicon_is_empty_without_examples_of_both_classes(spark, labels):
    docs = documents(
        spark, [" wretch ".join(generate_text(Random(0), 50).split()), "kind", "kind"]
    )
    assert (
        learn_lexicon(docs, create_df(spark, "doc_id long, toxic int", labels)).weights
        == {}
    )


def test_keeps_terms_with_equal_support_and_raises_above_max_terms(spark):
    rng = Random(2)
    insults = ["wretch", "fiend", "lout"]
    toxic_texts = [
        " ".join(f"{generate_text(rng, 20)} {word}" for word in [*insults, "."])
        for _ in range(20)
    ]
    docs = documents(spark, toxic_texts + [generate_text(rng, 80) for _ in range(200)])
    labels = docs.selectExpr("doc_id", "int(doc_id < 20) AS toxic")
    assert set(learn_lexicon(docs, labels, max_terms=3).weights) == set(insults)
    with pytest.raises(ValueError, match="more than 2 terms"):
        learn_lexicon(docs, labels, max_terms=2)
