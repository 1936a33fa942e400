import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchlens.functions import text
from searchlens.functions.porter import porter_stems
from searchlens.operators.judging import truncated_text
from searchlens.plans import retrieval
from tests import brute_force
from tests.support import assert_same_rows, make_df, read_table_rows

# Words from Porter's paper and their expected stems after all steps of the algorithm.
KNOWN_STEMS = """
    caresses>caress ponies>poni ties>ti caress>caress cats>cat feed>feed agreed>agre plastered>plaster bled>bled
    motoring>motor sing>sing conflated>conflat troubled>troubl sized>size hopping>hop tanned>tan falling>fall
    hissing>hiss fizzed>fizz failing>fail filing>file happy>happi sky>sky relational>relat conditional>condit
    rational>ration valenci>valenc digitizer>digit conformabli>conform vileli>vile vietnamization>vietnam
    operator>oper feudalism>feudal decisiveness>decis hopefulness>hope sensibiliti>sensibl triplicate>triplic
    formative>form electrical>electr goodness>good revival>reviv allowance>allow airliner>airlin replacement>replac
    adoption>adopt homologou>homolog effective>effect probate>probat rate>rate cease>ceas controll>control roll>roll
    generalizations>gener oscillators>oscil as>as
"""


def evaluate_expression(spark, expression, values):
    rows = (
        make_df(spark, "n INT, text STRING", list(enumerate(values)))
        .select("n", expression)
        .collect()
    )
    return [row[1] for row in sorted(rows, key=lambda row: row[0])]


def stem_words(spark, words):
    return (
        make_df(spark, "words ARRAY<STRING>", [(words,)])
        .select(porter_stems("words"))
        .first()[0]
    )


def test_stemmer_matches_porter_paper_examples(spark):
    words, expected = zip(*(pair.split(">") for pair in KNOWN_STEMS.split()))
    assert stem_words(spark, list(words)) == list(expected)
    assert [brute_force.stem(word) for word in words] == list(expected)


def test_stemmer_matches_brute_force_on_random_suffix_combinations(spark):
    letters = "a e y y yy b l ll s ss t w x z".split()
    fragments = (
        letters
        + "at bl iz ed eed ing ies ion ent ment ational tional biliti ful ness ic al".split()
    )
    rng = random.Random(0)
    words = [
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(20_000)
    ]
    assert stem_words(spark, words) == [brute_force.stem(word) for word in words]


def test_stem_vocabulary_matches_brute_force_on_sample_tables(spark, sample_dir):
    texts = [row[1:] for row in read_table_rows(sample_dir, "corpus_docs")] + [
        row[1:2] for row in read_table_rows(sample_dir, "eval_queries")
    ]
    token_counts = Counter(
        token for fields in texts for token in brute_force.tokens(*fields)
    )
    forms_per_stem = Counter(map(brute_force.stem, token_counts))
    expected = [
        (token, brute_force.stem(token), n, forms_per_stem[brute_force.stem(token)])
        for token, n in token_counts.items()
    ]
    assert_same_rows(retrieval.stem_vocabulary(spark, sample_dir), expected)


def test_tokenizer_strips_accents_and_splits_on_anything_but_ascii_letters(spark):
    values = ["The Café, cafe\u0301!", "Straße x2y don't", "İz αβ 漢字", None, "of the"]
    expected = [["cafe", "cafe"], ["stra", "e", "x", "y", "don", "t"], ["iz"], [], []]
    assert evaluate_expression(spark, text.tokens("text"), values) == expected


def test_tokenizer_follows_unicode_decomposition_for_european_letters_and_symbols(
    spark,
):
    blocks = [
        range(0x20, 0x530),
        range(0x1E00, 0x2190),
        range(0xFB00, 0xFB07),
        range(0xFF01, 0xFF5F),
    ]
    values = [" ".join(f"q{chr(point)}z" for point in block) for block in blocks]
    assert evaluate_expression(spark, text.tokens("text"), values) == [
        brute_force.tokens(value) for value in values
    ]


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (None, ""),
        ("\u00a0abcd\t\n", "abcd"),
        ("abcde", "abcd…"),
        ("abc def", "abc…"),
        ("😀😀😀😀😀", "😀😀😀😀…"),
        ("a \n", "a"),
    ],
)
def test_truncation_counts_code_points_and_strips_unicode_whitespace(
    spark, value, expected
):
    assert evaluate_expression(spark, truncated_text(4), [value]) == [expected]


def test_strip_whitespace_stays_fast_on_long_internal_whitespace(spark):
    padded = "a" + " " * 500_000 + "b"
    assert evaluate_expression(
        spark, F.length(text.strip_whitespace("text")), [padded + " "]
    ) == [len(padded)]


def test_is_blank_matches_only_null_empty_or_ascii_spaces(spark):
    assert (
        evaluate_expression(
            spark, text.is_blank("text"), [None, "", "  ", "\t", "\u00a0", "-"]
        )
        == [True] * 3 + [False] * 3
    )


def test_numeric_ids_sort_by_value_and_before_all_others(spark):
    ids = ["-1", "007", "7", "9", "10", " 3", "1.5", "99999999999999999999", "c-2"]
    df = make_df(spark, "id STRING", [(value,) for value in reversed(ids)])
    assert [
        row.id for row in df.orderBy(*text.numeric_id_sort_keys("id")).collect()
    ] == ids
