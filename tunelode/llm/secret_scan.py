"""Detects credentials in text using only built-in DataFrame functions, without a shuffle.

Regex rules match the well-known formats. In addition, every long run of key characters is scored by
two character-level Markov chains, one trained on random strings and one on ordinary identifiers,
and is reported as ``random`` if the log-likelihood ratio favours the first.

Offsets are zero-based code point positions with exclusive ends. A null or empty text has no spans.
Each row is scanned independently and in full, so ids, duplicates and other columns have no effect.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelode.llm.corpus import doc_id, text_or_empty


class SecretRule(NamedTuple):
    """A regex detection rule.

    The secret is capture group ``group``, which must end the match of ``pattern``. Secrets shorter
    than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
CANDIDATE_RULE = SecretRule("random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
KINDS = tuple(rule.kind for rule in (*RULES, CANDIDATE_RULE))

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Interpolation weight of the character-class prior in each transition probability.
# It keeps words from languages missing from the training samples from scoring as random.
CLASS_WEIGHT = 0.4
MIN_LOG_RATIO = 8.0
SAMPLE_DOCUMENTS = 2000
SAMPLE_WORDS_PER_DOCUMENT = 60


@dataclass(frozen=True)
class RandomnessModel:
    """Transition log-likelihood ratios (random vs. ordinary) for each bigram over ``ALPHABET``."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit both Markov chains on ``(token, is_random)`` rows, skipping rows with nulls.

        Unless both labels have samples, the model never classifies a string as random.
        """
        bigrams = F.regexp_extract_all("token", F.lit(f"(?=([{ALPHABET}]{{2}}))"))
        transitions = samples.dropna(subset=["token", "is_random"]).select(
            "is_random", F.explode(bigrams).alias("pair")
        )
        counts = {True: Counter(), False: Counter()}
        # Safe to collect: there are at most two rows per bigram of the alphabet.
        for is_random, bigram, count in (
            transitions.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][bigram] = count
        if not all(counts.values()):
            return cls((0.0,) * len(ALPHABET) ** 2)
        probabilities = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
            strict=True,
        )
        return cls(
            tuple(
                math.log(p_random / p_ordinary)
                for p_random, p_ordinary in probabilities
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a non-empty string over ``ALPHABET``."""
        # Use one literal that Catalyst constant-folds into an array, not thousands of literals.
        ratios_csv = F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios))
        ratios = F.split(ratios_csv, ",").cast("array<double>")

        def sum_log_ratios(states: Column) -> Column:
            n_transitions = F.size(states) - 1
            transition_ratios = F.zip_with(
                F.slice(states, 1, n_transitions),
                F.slice(states, 2, n_transitions),
                lambda source, target: F.get(ratios, source * len(ALPHABET) + target),
            )
            return F.aggregate(
                transition_ratios, F.lit(0.0), lambda acc, ratio: acc + ratio
            )

        states = F.transform(
            F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1
        )
        return _let(states, sum_log_ratios)


def build_training_samples(
    docs: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    words_per_document: int = SAMPLE_WORDS_PER_DOCUMENT,
) -> DataFrame:
    """Generate synthetic ``(token, is_random)`` training rows from an unlabelled corpus.

    Identifiers are built in common naming styles from ``words_per_document`` words of each of at
    most ``max_documents`` documents. Random strings are digests of those words in common encodings.
    """
    sample_key = F.pmod(F.xxhash64(doc_id(), text_or_empty()), F.lit(2**40))
    words = F.regexp_extract_all(
        text_or_empty(), F.lit(r"(?<!\S)([A-Za-z]{2,24})[.,]?(?!\S)")
    )
    sampled_docs = (
        docs.filter(
            sample_key < 2**40 * min(1.0, 2 * max_documents / max(docs.count(), 1))
        )
        .select(
            sample_key.alias("lot"),
            F.slice(words, 1, words_per_document).alias("words"),
        )
        .orderBy("lot", "words")
        .limit(max_documents)
    )
    triples = F.regexp_extract_all(
        F.lower(F.array_join("words", " ")), F.lit(r"(\S+( \S+){0,2})")
    )
    phrases = sampled_docs.repartition("lot").select(F.explode(triples).alias("phrase"))
    phrase = F.col("phrase")
    digest = F.sha2("phrase", 256)
    checksum = F.crc32(phrase.cast("binary"))
    camel = F.translate(F.initcap(phrase), " ", "")
    base64 = F.base64(F.unhex(digest))
    formats_by_label = {
        False: [
            *(F.translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
            F.upper(F.translate(phrase, " ", "_")),
            camel,
            F.concat(camel, checksum % 100),
            *(
                F.concat(F.repeat(F.lit(char), (checksum % 9).cast("int")), camel)
                for char in "-_/+"
            ),
            F.concat_ws("_", F.translate(phrase, " ", "_"), checksum),
        ],
        True: [
            digest,
            F.upper(digest),
            *(F.translate(base64, "+/", altchars) for altchars in ("+/", "-_", "")),
            F.upper(F.translate(base64, "+/", "")),
            F.lower(F.translate(base64, "+/", "")),
        ],
    }
    labelled = [
        F.struct(
            F.get(F.array(*formats), F.pmod(F.hash(phrase), F.lit(len(formats)))).alias(
                "token"
            ),
            F.lit(is_random).alias("is_random"),
        )
        for is_random, formats in formats_by_label.items()
    ]
    return phrases.select(F.inline(F.array(*labelled)))


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> Column:
    """Return each secret's ``(kind, start, end)`` span, sorted by start, then by ``KINDS`` order.

    An assignment's span covers its value, or starts at its keyword if ``whole_matches`` is set.
    Random strings fully contained in a rule's span are not reported.
    """
    text = F.coalesce(text, F.lit(""))
    random_spans = F.filter(
        _match_spans(text, CANDIDATE_RULE),
        lambda span: model.log_ratio(span["secret"]) >= min_log_ratio,
    )
    rule_spans = (_match_spans(text, rule, whole_matches) for rule in RULES)
    all_spans = F.sort_array(F.concat(*rule_spans, random_spans))

    def drop_contained_random_spans(spans: Column) -> Column:
        return _let(
            _prefix_scan(spans["end"], F.greatest),
            lambda running_max_ends: F.filter(
                spans,
                lambda span, i: (span["kind"] != CANDIDATE_RULE.kind)
                | (span["end"] > F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))),
            ),
        )

    return F.transform(
        _let(all_spans, drop_contained_random_spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row; see ``secret_spans``."""
    spans = secret_spans(F.col("text"), model, min_log_ratio, whole_matches)
    return docs.select(doc_id(), spans.alias("spans"))


def _match_spans(text: Column, rule: SecretRule, whole_matches: bool = False) -> Column:
    """Return the spans that match one rule.

    Spark doesn't expose match offsets, so they are derived from cumulative gap and match lengths.
    """
    pattern = F.lit(rule.pattern)

    def build_span(end: Column, capture: Column) -> Column:
        secret = capture["secret"]
        return F.struct(
            (end - F.length(capture["match"] if whole_matches else secret)).alias(
                "start"
            ),
            F.lit(KINDS.index(rule.kind)).alias("order"),
            F.lit(rule.kind).alias("kind"),
            end.alias("end"),
            secret.alias("secret"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        secrets = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        captures = F.zip_with(
            matches, secrets, lambda a, b: F.struct(a.alias("match"), b.alias("secret"))
        )
        spans = F.zip_with(
            _prefix_scan(lengths, lambda a, b: a + b), captures, build_span
        )
        valid_spans = F.filter(
            spans, lambda span: F.length(span["secret"]) >= rule.min_length
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return _let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima by stride doubling; appending one by one is quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return _let(numbers, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Catalyst would recompute it in lambdas."""
    return F.transform(F.array(value), body)[0]


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return the smoothed transition matrix over ``ALPHABET``, flattened in row-major order."""
    probabilities = []
    for sources in CHARACTER_CLASSES:
        class_counts = [
            1 + sum(counts[a + b] for a in sources for b in targets)
            for targets in CHARACTER_CLASSES
        ]
        class_priors = [
            count / sum(class_counts) / len(targets)
            for count, targets in zip(class_counts, CHARACTER_CLASSES, strict=True)
            for _ in targets
        ]
        for source in sources:
            source_total = sum(counts[source + target] for target in ALPHABET)
            probabilities += [
                CLASS_WEIGHT * prior
                + (1 - CLASS_WEIGHT)
                * (counts[source + target] + prior)
                / (source_total + 1)
                for target, prior in zip(ALPHABET, class_priors, strict=True)
            ]
    return probabilities
