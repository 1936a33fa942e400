"""Porter stemmer implemented as Spark SQL expressions (M. Porter, "An Algorithm for Suffix Stripping", 1980).

A "y" that acts as a consonant is temporarily marked as "Y". This makes vowels a simple character class, so each
condition in the paper can be expressed as a regular expression on the stem.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
_HAS_VOWEL = f"{_CONSONANT}*+{_VOWEL}.*"
_MEASURE_ABOVE_0 = f"{_VOWEL}{_CONSONANT}"
_MEASURE_ABOVE_1 = f"{_VOWEL}{_CONSONANT}.*{_VOWEL}{_CONSONANT}"
_ONE_SHORT_SYLLABLE = f"^{_CONSONANT}+{_VOWEL}[^aeiouywxY]$"

# Suffix rules for steps 2, 3 and 4 of the paper.
_STEP_2_RULES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_STEP_3_RULES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4_SUFFIXES = "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize"


def _replace(word: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({word}, r'{pattern}', '{replacement}')"


def _mark_consonant_y(word: str) -> str:
    """Mark consonant "y" as "Y", and uppercase one- and two-letter words so that no suffix rule matches them."""
    marked = _replace(word, f"(^|{_VOWEL})y", "$1Y")
    return f"if(length({word}) > 2, {marked}, upper({word}))"


def _strip_plural_suffix(word: str) -> str:
    return _replace(word, "(ss|i)es$|(ss)$|s$", "$1$2")


def _strip_participle_suffix(word: str) -> str:
    stem = _replace(word, "(ed|ing)$")
    undoubled = _replace(stem, r"([^aeiouylsz])\1$", "$1")
    adjusted_stem = f"if({stem} RLIKE '(at|bl|iz)$|{_ONE_SHORT_SYLLABLE}', {stem} || 'e', {undoubled})"
    eed_to_ee = _replace(word, f"^(.*{_MEASURE_ABOVE_0}.*ee)d$", "$1")
    return f"""CASE WHEN endswith({word}, 'eed') THEN {eed_to_ee}
                    WHEN {word} RLIKE '^{_HAS_VOWEL}(ed|ing)$' THEN {adjusted_stem}
                    ELSE {word} END"""


def _final_y_to_i(word: str) -> str:
    return _replace(word, f"^({_HAS_VOWEL})[yY]$", "$1i")


def _replace_longest_suffix(word: str, rules: dict[str, str]) -> str:
    cases = []
    for suffix in sorted(rules, key=len, reverse=True):
        stem = f"left({word}, length({word}) - {len(suffix)})"
        replaced = f"if({stem} RLIKE '{_MEASURE_ABOVE_0}', {stem} || '{rules[suffix]}', {word})"
        cases.append(f"WHEN endswith({word}, '{suffix}') THEN {replaced}")
    return f"CASE {' '.join(cases)} ELSE {word} END"


def _strip_derivational_suffix(word: str) -> str:
    stem = _replace(word, f"({_STEP_4_SUFFIXES})$")
    return f"if({stem} RLIKE '{_MEASURE_ABOVE_1}', {stem}, {word})"


def _strip_final_e(word: str) -> str:
    stem = _replace(word, "e$")
    is_long_enough = f"{stem} RLIKE '{_MEASURE_ABOVE_0}' AND {stem} NOT RLIKE '{_ONE_SHORT_SYLLABLE}'"
    return f"if(endswith({word}, 'e') AND {is_long_enough}, {stem}, {word})"


def _undouble_final_l(word: str) -> str:
    return f"if(endswith({word}, 'll') AND {word} RLIKE '{_MEASURE_ABOVE_1}', {_replace(word, 'l$')}, {word})"


# Each step takes a SQL expression for a word and returns a SQL expression for the transformed word.
_STEPS = (
    _mark_consonant_y,
    _strip_plural_suffix,
    _strip_participle_suffix,
    _final_y_to_i,
    lambda word: _replace_longest_suffix(word, _STEP_2_RULES),
    lambda word: _replace_longest_suffix(word, _STEP_3_RULES),
    _strip_derivational_suffix,
    _strip_final_e,
    _undouble_final_l,
    lambda word: f"lower({word})",
)


def _apply_stemming_steps(words_sql: str) -> Column:
    """Apply each step in its own ``transform`` so it can reuse its input without re-evaluating earlier steps."""
    for step in _STEPS:
        words_sql = f"transform({words_sql}, word -> {step('word')})"
    return F.expr(words_sql)


def porter_stems(column: str) -> Column:
    """Stem each word in an array column of lowercase words. One- and two-letter words are left unchanged."""
    return _apply_stemming_steps(f"`{column}`")


def porter_stem(column: str) -> Column:
    """Stem a column of single words."""
    return _apply_stemming_steps(f"array(`{column}`)")[0]
