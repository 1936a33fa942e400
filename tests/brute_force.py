"""Brute-force, single-machine reference implementations for results that cannot be expressed in SQL."""

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import groupby

from searchlens.functions.text import STOP_WORDS

# The rules of steps 2 to 4 in Porter's paper, as suffix>replacement.
_STEP_2_RULES = (
    "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous ization>ize "
    "ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble"
)
_STEP_3_RULES = "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>"
_STEP_4_RULES = "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>"


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _apply_longest_suffix_rule(word: str, rules: str, condition) -> str:
    matching_rules = [
        rule.split(">") for rule in rules.split() if word.endswith(rule.split(">")[0])
    ]
    if not matching_rules:
        return word
    suffix, replacement = max(matching_rules, key=lambda rule: len(rule[0]))
    base = word.removesuffix(suffix)
    return base + replacement if condition(base, suffix) else word


@cache
def stem(word: str) -> str:
    if len(word) <= 2:
        return word
    word = _apply_longest_suffix_rule(word, "sses>ss ies>i ss>ss s>", lambda *_: True)
    stripped = _apply_longest_suffix_rule(
        word,
        "eed>ee ed> ing>",
        lambda base, suffix: (
            _measure(base) if suffix == "eed" else "v" in _consonant_vowel_pattern(base)
        ),
    )
    if stripped != word and not word.endswith("eed"):
        if stripped.endswith(("at", "bl", "iz")) or (
            _measure(stripped) == 1 and _ends_with_cvc(stripped)
        ):
            stripped += "e"
        elif (
            _consonant_vowel_pattern(stripped).endswith("cc")
            and stripped[-1] == stripped[-2]
            and stripped[-1] not in "lsz"
        ):
            stripped = stripped[:-1]
    word = _apply_longest_suffix_rule(
        stripped, "y>i", lambda base, _: "v" in _consonant_vowel_pattern(base)
    )
    for rules in (_STEP_2_RULES, _STEP_3_RULES):
        word = _apply_longest_suffix_rule(
            word, rules, lambda base, _: _measure(base) > 0
        )
    word = _apply_longest_suffix_rule(
        word,
        _STEP_4_RULES,
        lambda base, suffix: _measure(base) > 1
        and (suffix != "ion" or base[-1] in "st"),
    )
    word = _apply_longest_suffix_rule(
        word,
        "e>",
        lambda base, _: _measure(base) > 1
        or (_measure(base) == 1 and not _ends_with_cvc(base)),
    )
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def tokens(*texts: str | None, stemmed: bool = False) -> list[str]:
    decomposed = unicodedata.normalize(
        "NFD", " ".join(text or "" for text in texts).lower()
    )
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return [
        stem(word) if stemmed else word
        for word in re.findall("[a-z]+", unaccented)
        if word not in STOP_WORDS
    ]


class Bm25:
    def __init__(self, docs, stemmed, k1=1.2, b=0.75):
        self.bags = {
            doc_id: Counter(tokens(title, text, stemmed=stemmed))
            for doc_id, title, text in docs
        }
        self.df = Counter(
            term for term_freqs in self.bags.values() for term in term_freqs
        )
        self.mean_length = sum(
            term_freqs.total() for term_freqs in self.bags.values()
        ) / len(self.bags)
        self.k1, self.b = k1, b

    def weight(self, term, term_freqs):
        idf = math.log10(
            1 + (len(self.bags) - self.df[term] + 0.5) / (self.df[term] + 0.5)
        )
        length_norm = self.k1 * (
            1 - self.b + self.b * term_freqs.total() / self.mean_length
        )
        return idf * (self.k1 + 1) * term_freqs[term] / (term_freqs[term] + length_norm)

    def ranking(self, boosts: dict[str, float]) -> list[tuple[str, float]]:
        """Return (doc_id, score) for every matching document, in descending score order."""
        scores = [
            (
                doc_id,
                sum(
                    boost * self.weight(term, term_freqs)
                    for term, boost in boosts.items()
                    if term in term_freqs
                ),
            )
            for doc_id, term_freqs in self.bags.items()
        ]
        return sorted(
            (hit for hit in scores if hit[1]),
            key=lambda hit: (-round(hit[1], 9), hit[0]),
        )


def bm25_rankings(
    docs, queries, stemmed=True, k1=1.2, b=0.75
) -> dict[str, list[tuple[str, float]]]:
    index = Bm25(docs, stemmed, k1, b)
    return {
        query_id: index.ranking(dict.fromkeys(tokens(text, stemmed=stemmed), 1))
        for query_id, text, *_ in queries
    }


def rank_with_feedback(docs, queries, stemmed=True) -> list[tuple]:
    """Rank with pseudo-relevance feedback and return (query_id, rank, doc_id, score, first_rank) rows."""
    index, rows = Bm25(docs, stemmed), []
    for query_id, text, *_ in queries:
        query_terms = set(tokens(text, stemmed=stemmed))
        feedback_docs, term_weights = (
            index.ranking(dict.fromkeys(query_terms, 1))[:10],
            Counter(),
        )
        for doc_id, score in feedback_docs:
            term_weights.update(
                {
                    term: score * tf / index.bags[doc_id].total()
                    for term, tf in index.bags[doc_id].items()
                }
            )
        expansion_terms = sorted(
            term_weights, key=lambda term: (-round(term_weights[term], 9), term)
        )[:10]
        boosts = Counter(
            {
                term: 0.5
                * term_weights[term]
                / sum(map(term_weights.get, expansion_terms))
                for term in expansion_terms
            }
        )
        boosts.update({term: 0.5 / len(query_terms) for term in query_terms})
        first_pass_ranks = {
            doc_id: rank for rank, (doc_id, _) in enumerate(feedback_docs, 1)
        }
        for rank, (doc_id, score) in enumerate(index.ranking(boosts)[:10], 1):
            rows.append((query_id, rank, doc_id, score, first_pass_ranks.get(doc_id)))
    return rows


def find_best_sentence(claim: str | None, text: str | None) -> tuple:
    """Return (n_shared, sentence_no, sentence, visible) for the sentence sharing the most terms with the claim."""
    claim_terms = set(tokens(claim, stemmed=True))
    best = (0, None, None, None)
    for sentence_no, match in enumerate(
        re.finditer(r"(?s)\S.*?(?:(?<=[.!?])(?=\s)|\Z)", (text or "").strip()), 1
    ):
        if (n_shared := len(claim_terms & set(tokens(match[0], stemmed=True)))) > best[
            0
        ]:
            best = (n_shared, sentence_no, match[0], match.end() <= 600)
    return best


def get_top_k_rows(rankings, k=10) -> list[tuple]:
    """Return (query_id, doc_id, rank, score) rows for the top k hits of each query."""
    return [
        (query_id, doc_id, rank, score)
        for query_id, hits in rankings.items()
        for rank, (doc_id, score) in enumerate(hits[:k], 1)
    ]


def mean_recall_and_rr(rankings, qrels, k=10) -> tuple[float, float, int]:
    positives = defaultdict(list)
    for query_id, doc_id, relevance, *_ in qrels:
        if relevance > 0:
            positives[query_id].append(doc_id)
    recall = rr = 0.0
    for query_id, relevant_ids in positives.items():
        top_ids = [doc_id for doc_id, _ in rankings.get(query_id, [])[:k]]
        recall += sum(doc_id in top_ids for doc_id in relevant_ids) / len(relevant_ids)
        rr += max(
            (
                1 / (top_ids.index(doc_id) + 1)
                for doc_id in relevant_ids
                if doc_id in top_ids
            ),
            default=0,
        )
    return recall / len(positives), rr / len(positives), len(positives)


def find_connected_components(elements_by_key: dict) -> list[set]:
    """Group keys into connected components, where two keys are linked if their sets share an element."""
    components = []
    for key, elements in elements_by_key.items():
        members, merged_elements = {key}, set(elements)
        for overlapping in [
            component for component in components if component[1] & set(elements)
        ]:
            components.remove(overlapping)
            members, merged_elements = (
                members | overlapping[0],
                merged_elements | overlapping[1],
            )
        components.append((members, merged_elements))
    return [members for members, _ in components]


def sessionize_searches(searches) -> list[list[tuple]]:
    """Group searches into sessions with a 30-minute inactivity timeout, skipping null users and timestamps."""
    valid_searches = sorted(
        (row for row in searches if row[1] is not None and row[5]),
        key=lambda row: (row[1], row[5], row[0]),
    )
    sessions = []
    for _, rows in groupby(valid_searches, key=lambda row: row[1]):
        previous_ts = None
        for row in rows:
            if previous_ts is None or row[5] - previous_ts > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(row)
            previous_ts = row[5]
    return sessions


def parse_reply_numbers(response: str | None) -> list[int] | None:
    """Parse the slot numbers from a JSON reply, or return None if it is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_integer(element):
        if isinstance(element, str) and not re.fullmatch(" *[+-]?[0-9]+ *", element):
            raise ValueError(element)
        return int(element)

    try:
        slots = json.loads(response.strip(), parse_constant=reject_constant)["slots"]
        return (
            [parse_integer(element) for element in slots]
            if isinstance(slots, list)
            else None
        )
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
