"""Detects secrets with regex rules and two character-level Markov models. Uses only built-in functions.

The rules match well-known formats. Any other long run of key-like characters is a secret if it is
much more likely under a model of random strings than under a model of ordinary identifiers. Scanning
is a single expression per row: it needs no shuffle, and runs in roughly linear time in the text length.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    percentile_approx,
    position,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tasteloom.functions.draws import DEFAULT_SEED, random_int
from tasteloom.session import cached

LengthFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports capture group ``group`` as a secret if it has at least ``shortest`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
RANDOM_KEY_RULE = SecretRule("random", "[A-Za-z0-9+/_-]{16,}")
SECRET_KINDS = [rule.kind for rule in (*BASE_RULES, RANDOM_KEY_RULE)]

# Markov state 0 represents both the start of a string and any character outside this alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
NUM_STATES = len(ALPHABET) + 1
UNIGRAM_WEIGHT = 0.2
# Secrets are far rarer than identifiers, so require a likelihood ratio of at least a few thousand.
MIN_THRESHOLD = 8.0


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio of each character transition, for random strings versus ordinary identifiers.

    A string is classified as a secret if the sum over its transitions exceeds ``threshold``.
    """

    log_ratios: Sequence[float]
    threshold: float = MIN_THRESHOLD

    def log_likelihood_ratio(self, value: Column) -> Column:
        # Pass the table as one string so it reaches the JVM in a single call; Spark constant-folds it.
        table = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _transition_indices(value),
            lit(0.0),
            lambda acc, transition: acc + get(table, transition),
        )


def fit_secret_model(
    samples: DataFrame, false_positive_rate: float = 0.001, seed: int = DEFAULT_SEED
) -> SecretModel:
    """Fit the model from transition counts in ``samples`` (``value``, ``is_random``), ignoring rows with nulls.

    The threshold is calibrated to ``false_positive_rate`` on a 20% holdout of the identifiers, using a model fitted
    on the remaining samples, and is at least ``MIN_THRESHOLD``. At most ``4 * NUM_STATES ** 2`` counts are collected
    to the driver. Raises ``ValueError`` unless both classes are present.
    """
    with cached(
        samples.withColumn("held_out", random_int(5, seed, "value") == 0)
    ) as split_samples:
        transitions = split_samples.select(
            "is_random",
            "held_out",
            explode(_transition_indices(col("value"))).alias("step"),
        )
        transition_counts = (
            transitions.groupBy("is_random", "held_out", "step").count().collect()
        )
        if not (log_ratios := _log_likelihood_ratios(transition_counts)):
            raise ValueError(
                "the samples must hold both random strings and ordinary ones"
            )
        if not (
            train_log_ratios := _log_likelihood_ratios(
                [row for row in transition_counts if not row.held_out]
            )
        ):
            return SecretModel(log_ratios)
        score = SecretModel(train_log_ratios).log_likelihood_ratio(col("value"))
        (threshold,) = (
            split_samples.filter("held_out AND NOT is_random")
            .agg(percentile_approx(score, 1 - false_positive_rate))
            .first()
        )
    return SecretModel(log_ratios, max(threshold or 0.0, MIN_THRESHOLD))


def _log_likelihood_ratios(transition_counts: Sequence[Row]) -> list[float] | None:
    counts = defaultdict(Counter)
    for is_random, _, transition, count in transition_counts:
        counts[is_random][transition] += count
    if not (counts[True] and counts[False]):
        return None
    return [
        round(math.log(a / b), 4)
        for a, b in zip(
            _smoothed_probabilities(counts[True]),
            _smoothed_probabilities(counts[False]),
        )
    ]


def _smoothed_probabilities(counts: dict[int, int]) -> list[float]:
    """Return transition probabilities, interpolated with unigram probabilities so that none is zero."""
    source_counts = Counter()
    target_counts = Counter()
    for transition, count in counts.items():
        source_counts[transition // NUM_STATES] += count
        target_counts[transition % NUM_STATES] += count
    unigram_probs = [
        (target_counts[state] + 1) / (target_counts.total() + NUM_STATES)
        for state in range(NUM_STATES)
    ]
    return [
        (1 - UNIGRAM_WEIGHT)
        * (counts.get(source * NUM_STATES + target, 0) + unigram_probs[target])
        / (source_counts[source] + 1)
        + UNIGRAM_WEIGHT * unigram_probs[target]
        for source in range(NUM_STATES)
        for target in range(NUM_STATES)
    ]


def find_secret_spans(
    model: SecretModel,
    text_col: str = "text",
    length: LengthFunction = F.length,
    whole_matches: bool = False,
) -> Column:
    """Return ``kind``, ``start`` and ``end`` for every secret in the text, sorted by start and then ``SECRET_KINDS`` order.

    Offsets are zero-based, in the unit of ``length`` (code points by default), and ``end`` is exclusive. Each rule
    yields its leftmost non-overlapping matches. A ``random`` span is dropped if a rule's span covers it.
    A null or empty text has no spans. An assignment's span covers its value, or starts at its name with ``whole_matches``.
    """
    content = coalesce(col(text_col).cast("string"), lit(""))
    spans_by_rule = [
        _find_match_spans(content, rule, length, whole_matches) for rule in BASE_RULES
    ]
    candidates = _find_match_spans(content, RANDOM_KEY_RULE, length)
    spans_by_rule.append(
        F.filter(
            candidates,
            lambda span: model.log_likelihood_ratio(span["value"]) > model.threshold,
        )
    )

    def drop_if_covered(span: Column, prev_max_end: Column) -> Column:
        labelled_span = struct(
            get(lit(SECRET_KINDS), span["rank"]).alias("kind"),
            *_span_bounds(span["start"], span["end"]),
        )
        return when(
            (span["rank"] < len(BASE_RULES)) | (span["end"] > prev_max_end),
            labelled_span,
        )

    sorted_spans = sort_array(concat(*spans_by_rule))
    return array_compact(
        _let(
            sorted_spans,
            lambda spans: zip_with(spans, _running_max_ends(spans), drop_if_covered),
        )
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text``, or each run of overlapping secrets, with ``mask``.

    All rows and other columns are preserved, and texts that are null or contain no secret are unchanged.
    Empty input gives empty output.
    """
    text = col("text").cast("string")

    def redact(content: Column) -> Column:
        def build_segment(span: Column, prev_max_end: Column) -> Column:
            """Return the text before a span followed by the mask, or the remaining text after the last span."""
            gap = substring(
                content,
                prev_max_end + 1,
                coalesce(span["start"], F.length(content)) - prev_max_end,
            ).cast("string")
            return when(span.isNull(), gap).when(
                span["start"] >= prev_max_end, concat(gap, lit(mask))
            )

        secret_spans = find_secret_spans(model, length=octet_length)
        return concat_ws(
            "",
            _let(
                secret_spans,
                lambda spans: zip_with(spans, _running_max_ends(spans), build_segment),
            ),
        )

    # Slice as binary: byte offsets take constant time, whereas Spark scans from the start to find a code point.
    return docs.withColumn(
        "text", when(text.isNotNull(), _let(text.cast("binary"), redact))
    )


def _find_match_spans(
    text: Column, rule: SecretRule, length: LengthFunction, whole_matches: bool = False
) -> Column:
    """Return the spans matching ``rule``. Spark does not expose match offsets, so they are summed from match and gap lengths."""

    def with_size(value: Column, match: Column) -> Column:
        return struct(
            value.alias("value"),
            length(match if whole_matches else value).alias("size"),
        )

    def to_span(match: Column, end: Column) -> Column:
        start_col, end_col = _span_bounds(end - match["size"], end)
        return struct(
            start_col,
            lit(SECRET_KINDS.index(rule.kind)).alias("rank"),
            end_col,
            match["value"].alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        values = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        match_spans = zip_with(zip_with(values, matches, with_size), ends, to_span)
        return when(size(matches) > 0, match_spans).otherwise(array())

    spans = _let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)
    return F.filter(spans, lambda span: F.length(span["value"]) >= rule.shortest)


def _span_bounds(start: Column, end: Column) -> tuple[Column, Column]:
    return start.alias("start"), end.alias("end")


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span, followed by the overall maximum."""
    return _prefix_scan(array_prepend(spans["end"], 0), greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling, since appending to an array element by element is quadratic."""

    def scan_step(totals: Column, stride: Column) -> Column:
        updated = transform(
            totals,
            lambda total, i: coalesce(combine(total, get(totals, i - stride)), total),
        )
        return when(stride < size(totals), updated).otherwise(totals)

    return aggregate(
        expr(f"array{tuple(1 << power for power in range(31))}"), values, scan_step
    )


def _transition_indices(value: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * NUM_STATES + state,
        )

    return _let(
        transform(
            split(value, ""), lambda character: position(character, lit(ALPHABET))
        ),
        encode_transitions,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if lambdas inside ``body`` reference it repeatedly."""
    return get(transform(array(value), lambda bound: body(bound)), 0)
