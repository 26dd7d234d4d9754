"""Finding licences by their sentences, with built-in functions only and without a shuffle.

A text is cut into sentences, and each is normalised and mapped to the identifiers of the known licence sentences that
it matches. The sequence of identifiers is then held against an ordered list of rules.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from driftline.llm.frames import unpack
from driftline.llm.license_catalog import CATEGORIES, CUES, RULES, SENTENCES, Rule
from driftline.plans.sizing import repartition_if_small
from driftline.storage import generate_unique_token

# Stands for a sentence that speaks of a licence and is not a known one.
UNKNOWN = "UNKNOWN"

# A sentence ends at a stop before white space, unless that closes "v." or "ver.", and at a line without words. Other
# line breaks may be wrapping.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_NOT_WORD_OR_NUMBER = r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    cues: Sequence[str] = CUES,
    text_col: str = "text",
) -> DataFrame:
    """Add what each whole text says about its licence, in place of any columns of these names:

    - ``sentence_ids``: the identifiers of its licence sentences in order, with a colon and any stated version;
    - ``licenses``: the distinct names of the rules that match, in the order of the rules, and the first as ``license``;
    - ``license_category``: the most binding of their categories, else ``unknown`` if there are licence sentences, else
      ``none``. "All rights reserved" beside a grant does not take that grant back.

    Case, punctuation, comment markers and wrapped lines make no difference. Each row is judged alone, so repeated rows
    agree. A null or empty text has empty lists and a null ``license``. An empty table gives an empty result.
    """
    work = f"work_{generate_unique_token()}"

    def has_cue(text: Column) -> Column:
        return reduce(or_, (text.contains(cue) for cue in cues))

    steps = (
        lambda _: lower(coalesce(text_col, lit(""))),
        lambda text: when(
            has_cue(text), F.filter(split(text, _SENTENCE_END), has_cue)
        ).otherwise(array()),
        lambda found: flatten(
            transform(
                transform(found, _normalise_sentence),
                lambda own: _identify_sentence(own, sentences),
            )
        ),
        lambda ids: struct(ids.alias("ids"), _match_rules(ids, rules).alias("matches")),
        _summarise_matches,
    )
    return unpack(
        reduce(
            lambda frame, step: frame.withColumn(work, step(col(work))),
            steps,
            repartition_if_small(docs),
        ),
        work,
    )


def _normalise_sentence(sentence: Column) -> Column:
    return replace(
        trim(regexp_replace(sentence, _NOT_WORD_OR_NUMBER, " ")),
        lit("licenc"),
        lit("licens"),
    )


def _identify_sentence(sentence: Column, sentences: Mapping[str, str]) -> Column:
    def identifier(name: str, pattern: str) -> Column:
        if not re.compile(pattern).groups:
            return when(sentence.rlike(pattern), name)
        version = regexp_replace(regexp_extract(sentence, pattern, 1), r"^\d+$", "$0.0")
        return when(
            sentence.rlike(pattern),
            concat_ws(":", lit(name), when(version != "", version)),
        )

    known = F.filter(
        array(*(identifier(*entry) for entry in sentences.items())),
        lambda name: name.isNotNull(),
    )
    otherwise = when(
        sentence.rlike(r"\blicens(?:e|ed|es|ing)\b"), array(lit(UNKNOWN))
    ).otherwise(array())
    # Passing the list through a function of its own has it computed once.
    return transform(
        array(known), lambda names: when(size(names) > 0, names).otherwise(otherwise)
    )[0]


def _match_rules(ids: Column, rules: Sequence[Rule]) -> Column:
    """The ``name`` and ``category`` of each match. Each rule sees only the identifiers that earlier ones have left."""
    nothing = array().cast("array<struct<name: string, category: string>>")
    table = array(
        *(lit([rule.name, rule.category, _sequence_pattern(rule)]) for rule in rules)
    )

    def apply(state: Column, rule: Column) -> Column:
        def match(version: Column) -> Column:
            name = replace(rule[0], lit("{}"), translate(version, ":", "-"))
            return struct(name.alias("name"), rule[1].alias("category"))

        found = transform(regexp_extract_all(state["left"], rule[2], 1), match)
        left = regexp_replace(state["left"], rule[2], lit("<>"))
        return struct(left.alias("left"), concat(state["found"], found).alias("found"))

    sequence = concat(lit("<"), array_join(array_remove(ids, UNKNOWN), "><"), lit(">"))
    start = struct(sequence.alias("left"), nothing.alias("found"))
    return when(
        size(ids) > 0, aggregate(table, start, apply, lambda state: state["found"])
    ).otherwise(nothing)


def _sequence_pattern(rule: Rule) -> str:
    first, *others = rule.sentences.split()
    later = (
        f"(?:<{name.rstrip('?')}(?::[^>]*)?>){'?' * name.endswith('?')}"
        for name in others
    )
    return f"<{first}((?::[^>]*)?)>{''.join(later)}"


def _summarise_matches(found: Column) -> Column:
    names = array_distinct(found["matches"]["name"])
    binding = get(
        array_intersect(lit(list(CATEGORIES)), found["matches"]["category"]), 0
    )
    unmatched = when(size(found["ids"]) > 0, "unknown").otherwise("none")
    return struct(
        found["ids"].alias("sentence_ids"),
        names.alias("licenses"),
        get(names, 0).alias("license"),
        coalesce(binding, get(found["matches"]["category"], 0), unmatched).alias(
            "license_category"
        ),
    )
