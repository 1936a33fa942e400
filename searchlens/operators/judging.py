"""Build prompts from pools and parse model replies into picks. A *run* is one model with one prompt version."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.replies import (
    get_integer_list,
    parse_json_object,
    filter_valid_indices,
)
from searchlens.functions.text import clip, null_to_empty, strip_whitespace
from searchlens.operators.joins import cross_join_dimension, lookup_join
from searchlens.operators.skew import repartition_for_compute

RUN_KEYS = ["model", "prompt_v"]
RUN_CLAIM_KEYS = [*RUN_KEYS, "query_id"]
STATUS_OK = 200
TEXT_CHARS = 600

PROMPT_TEMPLATE = """\
Below are a scientific claim and {pool_size} numbered paper abstracts. Decide which abstracts hold evidence for or \
against the claim.

Claim: {query_text}

{item_list}

Choose exactly {n_rel} distinct slot numbers from 1 to {pool_size}. Reply with one JSON object and nothing else; its \
key "slots" must hold the list of the numbers you chose.
"""

VERIFICATION_TEMPLATE = """\
Below are a scientific claim and {pool_size} numbered paper abstracts. An abstract counts only if one of its sentences \
supports or refutes the claim; sharing its topic or its words is not enough.

Claim: {query_text}

{item_list}

Choose exactly {n_rel} distinct slot numbers from 1 to {pool_size}. Reply with one JSON object and nothing else. Its \
key "slots" must hold the list of the numbers you chose, its key "verdict" one of "support", "refute" and \
"insufficient", and its key "quote" the deciding sentence, copied word for word from one of the abstracts you chose.
"""

# Built-in templates by prompt version. Any other version needs its own template.
TEMPLATES = {"v1": PROMPT_TEMPLATE, "v3": VERIFICATION_TEMPLATE}


def truncated_text(text_chars: int = TEXT_CHARS) -> Column:
    """Return an item's text, truncated as it appears in the prompt."""
    return clip(null_to_empty("text"), text_chars)


def truncate_items(items: DataFrame, text_chars: int = TEXT_CHARS) -> DataFrame:
    """Trim titles and texts, treating null as empty, and truncate texts to ``text_chars``. Titles are never truncated."""
    return items.withColumns(
        {
            "title": strip_whitespace(null_to_empty("title")),
            "text": truncated_text(text_chars),
        }
    )


def _render_template(template: str) -> Column:
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(null_to_empty(F.col(column).cast("string")))
    return F.concat(*parts)


def build_prompts(
    items: DataFrame, template: str = PROMPT_TEMPLATE, text_chars: int = TEXT_CHARS
) -> DataFrame:
    """Build one ``prompt`` per query. The template may use {query_text}, {n_rel}, {pool_size} and {item_list}.

    Texts are truncated before aggregation, so a group is no larger than the resulting prompt. ``shown`` maps slots to
    document ids, which do not appear in the prompt.
    """
    entry = F.struct(
        "slot", F.format_string("%d. %s\n   %s", "slot", "title", "text").alias("entry")
    )
    pools = truncate_items(items, text_chars).groupBy("query_id", "query_text", "n_rel")
    pools = pools.agg(
        F.count("*").cast("int").alias("pool_size"),
        F.array_join(
            F.sort_array(F.collect_list(entry)).getField("entry"), "\n\n"
        ).alias("item_list"),
        F.collect_list(F.struct("slot", "doc_id")).alias("shown"),
    )
    return pools.withColumn("prompt", _render_template(template))


def build_run_prompts(
    items: DataFrame,
    runs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    text_chars: int = TEXT_CHARS,
) -> DataFrame:
    """Build prompts for each run using the template for its prompt version, falling back to the default template."""
    rendered = [
        F.when(F.col("prompt_v") == version, _render_template(template))
        for version, template in templates.items()
    ]
    pools = cross_join_dimension(
        build_prompts(items, text_chars=text_chars), runs.select(*RUN_KEYS)
    )
    return pools.withColumn("prompt", F.coalesce(*rendered, "prompt"))


def is_answered() -> Column:
    """Return whether a call succeeded. The result is never null."""
    return F.col("status").eqNullSafe(STATUS_OK)


def get_answered_calls(replies: DataFrame) -> DataFrame:
    """Return the deduplicated successful calls."""
    return (
        replies.filter(F.col("status") == STATUS_OK)
        .select("reply_id", "query_id", *RUN_KEYS, "response")
        .distinct()
    )


def get_latest_answers(replies: DataFrame) -> DataFrame:
    """Return the latest successful response for each run and query."""
    answers = replies.filter(F.col("status") == STATUS_OK).groupBy(
        *RUN_KEYS, "query_id"
    )
    return answers.agg(
        F.max("reply_id").alias("reply_id"),
        F.max_by("response", "reply_id").alias("response"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``raw_slots``, the integers under the JSON key "slots", and ``parse_ok``.

    If any element is invalid, the parse fails and ``raw_slots`` is empty.
    """
    parsed = responses.withColumn(
        "raw_slots", get_integer_list(parse_json_object("response"), "slots")
    )
    is_valid = F.coalesce(
        F.forall("raw_slots", lambda slot: slot.isNotNull()), F.lit(False)
    )
    slots_or_empty = F.when(is_valid, F.col("raw_slots")).otherwise(F.array())
    return parsed.withColumns({"parse_ok": is_valid, "raw_slots": slots_or_empty})


def repair_slots(parsed: DataFrame) -> DataFrame:
    """Normalize ``raw_slots`` to min(n_rel, pool_size) distinct valid ``slots``, the last ``n_padded`` being padding.

    Padding uses the lowest unused slot numbers. These never exceed the required count, regardless of pool size.
    """
    n_required = F.least("n_rel", "pool_size").cast("int")
    filtered = parsed.withColumn(
        "slots", filter_valid_indices("raw_slots", F.col("pool_size"))
    )
    padded = F.slice(
        F.array_union("slots", F.sequence(F.lit(1), n_required)), 1, n_required
    )
    return filtered.withColumns(
        {
            "slots": padded,
            "n_padded": F.greatest(n_required - F.size("slots"), F.lit(0)),
        }
    )


def parse_and_repair_answers(answers: DataFrame, pool_specs: DataFrame) -> DataFrame:
    """Parse and repair the answers to the queries in ``pool_specs``, which provides ``n_rel`` and ``pool_size``."""
    matched = lookup_join(
        answers,
        pool_specs.select("query_id", "n_rel", "pool_size"),
        "query_id",
        "inner",
    )
    return repair_slots(
        parse_responses(repartition_for_compute(matched)).drop("response")
    )


def judge_picks(repaired: DataFrame, items: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per picked slot, with its document, a ``padded`` flag and any ``extra_cols`` from the answer.

    Slots with no matching item are dropped.
    """
    n_unpadded = (F.size("slots") - F.col("n_padded")).alias("n_own")
    exploded = repaired.select(
        *RUN_CLAIM_KEYS,
        *extra_cols,
        n_unpadded,
        F.posexplode("slots").alias("place", "slot"),
    )
    picks = lookup_join(
        exploded,
        items.select("query_id", "slot", "doc_id"),
        ["query_id", "slot"],
        "inner",
    )
    return picks.select(
        "query_id",
        "slot",
        "doc_id",
        *RUN_KEYS,
        (F.col("place") >= F.col("n_own")).alias("padded"),
        *extra_cols,
    )
