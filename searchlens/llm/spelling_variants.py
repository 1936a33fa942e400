"""Grouping a corpus's rare spellings under the far more frequent word that is one edit away.

Near words are found with asymmetric q-chunks (Qin, Wang, Lu, Xiao and Lin, 2011). The longer word of a pair is cut into
two disjoint chunks, of which one edit must leave one whole. That chunk is then among the other word's positional grams,
at most one place from where it was. Chunks and grams are joined, and the pairs that meet are verified.

Very many words can share a chunk, such as a common prefix. They are not paired: the edit lies in what the shared chunk
leaves of them, so those remainders are cut and matched in the same way, until every bucket is small.
"""

from __future__ import annotations

import json
import re
import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.batches import make_batched_udf, clean_text
from searchlens.llm.corpus import ROW_KEY, join_by_row_key, select_keyed_texts
from searchlens.operators.graph import resolve_root_pointers
from searchlens.operators.joins import broadcast_if_small, lookup_join, union_by_name
from searchlens.operators.skew import Transform
from searchlens.sources.scratch import Workspace, materialize

# Body of a regex character class: ASCII letters and the upper quarter of Latin-1 (U+00C0 to U+00FF).
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MAX_BUCKET_WORDS = 32

# Spark's levenshtein takes quadratic time even with a threshold, so longer words use a prefix/suffix comparison instead.
_MAX_SHORT_WORD_LENGTH = 128
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_TO_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return a (doc_id, word) row for each maximal run of at least ``min_length`` ``letters``, with ASCII lowercased.

    Texts are never truncated. Null and empty texts produce no rows, duplicate rows are each processed, and other
    columns are ignored.
    """
    matches = F.regexp_extract_all(
        clean_text("text"), F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    occurrences = docs.select("doc_id", F.explode(matches).alias("word"))
    return occurrences.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def _assign_chunk_buckets(df: DataFrame) -> DataFrame:
    """Assign each row's ``rest`` to two buckets, one per chunk of a string that is ``shorter_by`` characters longer.

    When ``shorter_by`` is 0, the buckets come from the row's own chunks. Otherwise they come from its q-grams within one
    position of each chunk. The lengths determine the shift: an edit after a chunk leaves it in place, and a deletion
    before it shifts it left by one. The q-grams at other positions can therefore be left out of the join.
    """
    rest = F.col("rest")
    length = F.length("rest") + F.col("shorter_by")
    half = F.floor(length / 2).cast("int")

    def build_qgram(position: Column, size: Column, shift: Column) -> Column:
        start = position + shift
        bucket = F.xxhash64("bucket", position, size, F.substr(rest, start + 1, size))
        remainder = F.concat(F.left(rest, start), F.substr(rest, start + size + 1))
        return F.struct(bucket.alias("bucket"), remainder.alias("rest"))

    qgrams = F.array(
        build_qgram(F.lit(0), half, F.lit(0)),
        build_qgram(half, length - half, -F.col("shorter_by")),
    )
    return df.select("word", "n", "shorter_by", F.inline(qgrams))


def _is_one_edit_apart(longer: Column, other: Column) -> Column:
    """Check whether substituting or deleting one code point of ``longer`` gives ``other``. The words must differ."""
    char_arrays = [
        F.regexp_extract_all(word, F.lit("(?s)."), 0) for word in (longer, other)
    ]
    first_mismatch = F.array_position(
        F.zip_with(*char_arrays, lambda a, b: a.eqNullSafe(b)), False
    )
    suffix_length = (F.length(longer) - first_mismatch).cast("int")
    suffixes_match = F.right(longer, suffix_length) == F.right(other, suffix_length)
    return F.when(
        F.length(longer) <= _MAX_SHORT_WORD_LENGTH, F.levenshtein(longer, other, 1) == 1
    ).otherwise(suffixes_match)


def find_similar_word_pairs(
    words: DataFrame,
    bucket_words: int = MAX_BUCKET_WORDS,
    store: Transform = materialize,
) -> DataFrame:
    """Return each pair of distinct (word, n) rows at edit distance 1 exactly once, as ``word, n, other, other_n``.

    Words are compared only within buckets of at most ``bucket_words`` rows, or when their remainder is down to one
    character, in which case every pair is a match. The limit does not affect the result.
    """
    pending = words.select(
        "word",
        "n",
        F.col("word").alias("rest"),
        F.explode(F.lit([0, 1])).alias("shorter_by"),
    )
    pending = pending.withColumn(
        "bucket", (F.length("word") + F.col("shorter_by")).cast("long")
    )
    joinable_dfs = []
    while not joinable_dfs or not pending.isEmpty():
        pending = _assign_chunk_buckets(pending)
        buckets = pending.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("shorter_by").alias("least")
        )
        buckets = buckets.filter((F.col("size") > 1) & (F.col("least") == 0)).drop(
            "least"
        )
        needs_split = (F.col("size") > bucket_words) & (
            F.length("rest") + F.col("shorter_by") > 1
        )
        pending = store(
            lookup_join(pending, buckets, "bucket", "inner")
            .withColumn("crowded", needs_split)
            .drop("size")
        )
        joinable_dfs.append(pending.filter(~F.col("crowded")))
        pending = pending.filter("crowded")

    qgrams = union_by_name(joinable_dfs)
    chunks = qgrams.filter(F.col("shorter_by") == 0).select("bucket", "word", "n")
    qgrams = qgrams.select(
        "bucket",
        "shorter_by",
        F.col("word").alias("other"),
        F.col("n").alias("other_n"),
    )
    word, other = F.col("word"), F.col("other")
    candidates = chunks.join(qgrams, "bucket").filter(
        (F.col("shorter_by") == 1) | (word < other)
    )
    return (
        candidates.filter(_is_one_edit_apart(word, other))
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    min_ratio: float = 10,
    bucket_words: int = MAX_BUCKET_WORDS,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point. ``n_near`` is a
    word's neighbour count, and ``form`` is its most frequent neighbour, with ties broken by code point order. ``form``
    and its count ``form_n`` are null unless that count is at least ``min_ratio`` times ``n``. ``root`` is the canonical
    spelling at the end of the chain of ``form`` links.

    Each input row counts as one occurrence, and null words are ignored. There is no limit on word length. Other columns
    are ignored, and empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"a form must be more frequent than its variants, so the ratio cannot be {min_ratio}"
        )
    with Workspace(occurrences.sparkSession) as workspace:
        counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
        # Making the length check depend on the count prevents predicate pushdown, which would run it on every occurrence.
        words = workspace.materialize(
            counts.filter(
                F.when(F.col("n") >= min_count, F.length("word")) >= max(min_length, 1)
            )
        )
        pairs = find_similar_word_pairs(words, bucket_words, workspace.materialize)
        directed_edges = [
            F.struct(
                F.col(word_col).alias("word"),
                (-F.col(count_col)).alias("rarity"),
                F.col(neighbour_col).alias("form"),
            )
            for word_col, neighbour_col, count_col in (
                ("word", "other", "other_n"),
                ("other", "word", "n"),
            )
        ]
        neighbours = pairs.select(F.inline(F.array(*directed_edges))).groupBy("word")
        neighbours = neighbours.agg(
            F.count("*").alias("n_near"),
            F.min(F.struct("rarity", "form")).alias("best"),
        )
        best = F.when(-F.col("best.rarity") >= min_ratio * F.col("n"), F.col("best"))
        form_columns = {
            "form": best.form,
            "form_n": -best.rarity,
            "n_near": F.zeroifnull("n_near"),
        }
        words = workspace.materialize(
            words.join(neighbours, "word", "left")
            .withColumns(form_columns)
            .drop("best")
        )

        variants = words.filter(F.col("form").isNotNull()).select(
            "word", F.col("form").alias("root")
        )
        words_with_roots = words.join(
            resolve_root_pointers(variants, "word", "root", workspace.materialize),
            "word",
            "left",
        )
        root = F.coalesce("root", "word").alias("root")
        return materialize(
            words_with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _match_case(original: str, root: str) -> str:
    if original.isupper():
        return root.translate(_TO_UPPER)
    return root[0].translate(_TO_UPPER) + root[1:] if original[0].isupper() else root


def normalize_spelling(
    docs: DataFrame,
    groups: DataFrame,
    min_length: int = MIN_LENGTH,
    letters: str = LETTERS,
) -> DataFrame:
    """Replace each variant with its ``root`` from ``group_variants`` and count the replacements in ``n_respelt``.

    Replacements preserve uppercase and initial capitalization for ASCII letters. The rest of the text is unchanged,
    except that invalid UTF-8 bytes in a modified text become U+FFFD. Each text is joined only to the variants it
    contains, so there is no size limit on ``groups`` or on a text.

    Null and empty texts are unchanged, duplicate rows are preserved, and ids may be null or non-unique. Other columns
    are preserved, an existing ``n_respelt`` is overwritten, and empty input gives empty output.
    """
    word_pattern = re.compile(f"[{letters}]{{{max(min_length, 1)},}}")

    def replace_variants(
        text: str | None, roots_json: str | None
    ) -> tuple[str | None, int]:
        if roots_json is None:
            return None, 0
        roots, parts, end = json.loads(roots_json), [], 0
        for match in word_pattern.finditer(text):
            if root := roots.get(match[0].translate(_TO_LOWER)):
                parts.append(text[end : match.start()] + _match_case(match[0], root))
                end = match.end()
        return "".join([*parts, text[end:]]), len(parts)

    with Workspace(docs.sparkSession) as workspace:
        variants = workspace.materialize(
            groups.filter(F.col("word") != F.col("root")).select("word", "root")
        )
        keyed_texts = select_keyed_texts(docs).select(
            F.struct(*ROW_KEY).alias("doc_id"), "text"
        )
        occurrences = extract_word_occurrences(keyed_texts, min_length, letters).select(
            "doc_id.*", "word"
        )
        occurrences = lookup_join(
            occurrences, broadcast_if_small(variants), "word", "inner"
        ).groupBy(*ROW_KEY)
        temp_col = f"roots_{uuid.uuid4().hex}"
        roots = F.map_from_entries(F.collect_set(F.struct("word", "root")))
        docs_with_roots = join_by_row_key(
            docs, materialize(occurrences.agg(F.to_json(roots).alias(temp_col))), "left"
        )
    text_to_rewrite = F.when(F.col(temp_col).isNotNull(), clean_text("text"))
    result = F.col(temp_col)
    rewritten = docs_with_roots.withColumn(
        temp_col,
        make_batched_udf(replace_variants, "STRUCT<text: STRING, n: BIGINT>")(
            text_to_rewrite, temp_col
        ),
    )
    return rewritten.withColumns(
        {"text": F.coalesce(result.text, "text"), "n_respelt": result.n}
    ).drop(temp_col)
