"""Finding personal data: by fixed rules first, and then by the contexts in which the corpus itself presents it.

What the rules find are the seeds. The words before and after them become patterns, such as "reach me at ...", and
patterns and identifier-like tokens form a graph. A pattern earns confidence from the known identifiers that it stands
beside, and a confident pattern vouches for its other tokens, which in turn support more patterns. This finds local
phone numbers, user names and account numbers for which there is no rule.

Only built-in functions are used. All expressions run in linear time and constant stack, however long a text is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from monthbook.llm.corpus import stored, prepare_texts
from monthbook.operators.joins import join_matching_nulls

# The expression of each kind, and the condition that a match must meet. Matches are leftmost and do not overlap.
DETECTION_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9]){15,}+",
        # The Luhn sum doubles every second digit from the right and adds up the digits of the result.
        """length(digits) <= 19 AND aggregate(
               transform(split(reverse(digits), ''), (digit, place) -> try_cast(digit AS int) * (1 + place % 2)),
               0, (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0""",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"),
}
DISCOVERED_KIND = "identifier"
PII_KINDS = (*DETECTION_RULES, DISCOVERED_KIND)

# What could be an identifier: digits in groups, or a token of six or more characters with a digit or an at sign.
_CANDIDATE_REGEX = (
    r"(?U)(?<![\w.@+/-])"
    r"(?:[+(]?[0-9][0-9 ().-]{4,30}[0-9](?![\w@/]|[.-]\w)|(?=[\w.@+/-]*[0-9@])\w[\w.@+/-]{4,}\w)"
)
_CONTEXT_CHARS = 60
_CUE_SLOTS = 1 << 22
_WORD_REGEX = r"\p{L}+"
_PATTERN_KEY_COLUMNS = ["side", "cue"]


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted."""

    # The known identifiers that it must stand beside.
    min_support: int = 3
    # The mean confidence of the different tokens beside it, where a seed has 1 and an unknown token 0.
    min_confidence: float = 0.5
    # The share of its occurrences in the corpus that have any such token beside them. This rules out words like "the".
    min_specificity: float = 0.1


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    trust: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Each ``doc_id`` with its ``spans`` of ``kind``, ``start``, exclusive ``stop`` and ``confidence``.

    Positions count code points from 0, and spans are in the order of :data:`KINDS` and then of their starts. Spans of
    different rules may overlap; discovered ones overlap no others. ``seeds`` may list more known identifiers in a
    column ``value``.

    A null or empty text has no spans, and a long one is read whole. Copies of a text all get its spans, but a repeated
    identifier supports a pattern only once. Rows without an id, repeated ids, other columns and empty tables are
    treated as :mod:`monthbook.llm` says.
    """
    texts = prepare_texts(docs)
    mentions = stored(_extract_mentions(texts))
    by_rule = mentions.filter(col("kind") != DISCOVERED_KIND)
    candidates = mentions.filter(col("kind") == DISCOVERED_KIND)
    known = (
        by_rule.select("value")
        if seeds is None
        else by_rule.select("value").union(seeds.select(lower("value")))
    )
    identifiers = _bootstrap_identifiers(
        _build_pattern_graph(texts, mentions, trust), known.dropna().distinct(), trust
    )
    found = by_rule.withColumn("confidence", lit(1.0)).unionByName(
        candidates.join(identifiers, "value")
    )

    order = array_position(lit(list(PII_KINDS)), col("kind"))
    span = struct("kind", "start", "stop", "confidence").alias("span")
    spans = found.groupBy("doc_id").agg(
        sort_array(collect_list(struct(order, span)))["span"].alias("spans")
    )
    return (
        texts.select("doc_id")
        .join(spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """The valid matches of the rules and the candidates apart from them, with their places and surrounding text."""
    expressions = {
        kind: expression for kind, (expression, _) in DETECTION_RULES.items()
    } | {DISCOVERED_KIND: _CANDIDATE_REGEX}
    scans = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(expression), 0).alias("matches"),
            split("text", expression).alias("gaps"),
        )
        for kind, expression in expressions.items()
    ]
    matches = (
        texts.filter(col("text").rlike("[0-9@]"))
        .select("doc_id", inline(array(*scans)))
        .selectExpr(
            "doc_id",
            "kind",
            f"""inline(transform(matches, (value, place) -> named_struct(
                    'place', place, 'value', value, 'advance', length(gaps[place]) + length(value),
                    'before', right(gaps[place], {_CONTEXT_CHARS}),
                    'after', left(gaps[place + 1], {_CONTEXT_CHARS}))))""",
        )
        .repartition("doc_id")
        .withColumn(
            "stop",
            F.sum("advance").over(
                Window.partitionBy("doc_id", "kind").orderBy("place")
            ),
        )
        .withColumn("start", col("stop") - length("value"))
        .withColumn("digits", regexp_replace("value", "[^0-9]", ""))
    )
    conditions = " ".join(
        f"WHEN '{kind}' THEN {condition}"
        for kind, (_, condition) in DETECTION_RULES.items()
    )
    valid = matches.filter(f"CASE kind {conditions} ELSE true END")

    document = Window.partitionBy("doc_id")
    by_rule = col("kind") != DISCOVERED_KIND
    last_stop = F.max(when(by_rule, col("stop"))).over(document.orderBy("start"))
    next_start = F.min(when(by_rule, col("start"))).over(
        document.orderBy(desc("start"))
    )
    return (
        valid.withColumn(
            "covered", (last_stop > col("start")) | (next_start < col("stop"))
        )
        .filter(by_rule | expr("covered IS NOT TRUE"))
        .select(
            "doc_id",
            "kind",
            "start",
            "stop",
            lower("value").alias("value"),
            "before",
            "after",
        )
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, trust: BootstrapConfig
) -> DataFrame:
    """The edges between specific patterns and the ``value`` beside them, with each pattern's number of ``values``.

    A pattern is a ``cue`` of one or two words on one ``side`` of a mention.
    """
    contexts = mentions.select(
        "value", _words("before").alias("before"), _words("after").alias("after")
    )
    cues = contexts.selectExpr(
        "value",
        """stack(4, 'before', try_element_at(before, -1),
                    'before', concat(try_element_at(before, -2), ' ', try_element_at(before, -1)),
                    'after', get(after, 0),
                    'after', concat(get(after, 0), ' ', get(after, 1))) AS (side, cue)""",
    )
    edges = stored(cues.dropna().groupBy(*_PATTERN_KEY_COLUMNS, "value").count())
    totals = edges.groupBy(_PATTERN_KEY_COLUMNS).agg(
        F.count("*").alias("values"), F.sum("count").alias("beside")
    )
    patterns = stored(totals.filter(col("values") >= trust.min_support))

    words = texts.select(_words("text").alias("words")).select(
        "words", posexplode_outer("words")
    )
    phrases = words.selectExpr(
        "stack(2, col, concat(col, ' ', get(words, pos + 1))) AS cue"
    )
    # However many patterns there are, they fill a bounded set of slots, which drops most phrases before any shuffle.
    slot = pmod(xxhash64("cue"), lit(_CUE_SLOTS)).alias("slot")
    likely = phrases.select("cue", slot).join(
        broadcast(patterns.select(slot).distinct()), "slot", "left_semi"
    )
    uses = likely.groupBy("cue").agg(F.count("*").alias("uses"))
    specific = patterns.join(uses, "cue").filter(
        col("beside") >= trust.min_specificity * col("uses")
    )
    return stored(
        join_matching_nulls(edges, specific, _PATTERN_KEY_COLUMNS).select(
            *_PATTERN_KEY_COLUMNS, "value", "values"
        )
    )


def _bootstrap_identifiers(
    edges: DataFrame, seeds: DataFrame, trust: BootstrapConfig
) -> DataFrame:
    """Score patterns by identifiers and identifiers by their best pattern in turn, until no new ``value`` is found."""
    known = stored(seeds.withColumn("confidence", lit(1.0)))
    count, before = known.count(), 0
    while count > before:
        # The extra value in the divisor keeps a pattern with few values below one with many.
        confidence = (F.sum("confidence") / (F.max("values") + 1)).alias("confidence")
        scored = (
            edges.join(known, "value")
            .groupBy(_PATTERN_KEY_COLUMNS)
            .agg(confidence, F.count("*").alias("support"))
        )
        trusted = scored.filter(
            f"support >= {trust.min_support} AND round(confidence, 9) >= {trust.min_confidence}"
        )
        vouched = join_matching_nulls(edges, trusted, _PATTERN_KEY_COLUMNS).select(
            "value", F.round("confidence", 9)
        )
        known = stored(
            known.union(vouched)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        count, before = known.count(), count
    return known


def _words(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(_WORD_REGEX), 0)
