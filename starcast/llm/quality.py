"""Quality filtering by weak supervision, using only DataFrame functions.

Labeling rules vote for a document, vote against it, or abstain. A label model estimates each
rule's reliability from agreement across the corpus, and documents are filtered on the resulting
probability. A single negative vote can therefore be outweighed by the other rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starcast.functions.values import let
from starcast.llm.corpus import prepare_texts, exclude_documents
from starcast.llm.expressions import WORD_PATTERN, shingles, words
from starcast.llm.label_model import ABSTAIN, AGAINST, FOR, LabelModel
from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.operators.tables import create_local_df

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"

# Vote pattern counts are collected to the driver: at most 3 ** MAX_RULES small rows.
MAX_RULES = 12


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function defined by SQL predicates over the columns of :func:`text_signals`."""

    name: str
    against: str
    approves: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote, with ``against`` taking precedence over ``approves``.

        The rule abstains if the document has no words or neither predicate holds.
        """
        return (
            when(col("n_words") == 0, ABSTAIN)
            .when(F.expr(self.against), AGAINST)
            .when(F.expr(self.approves), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "letters", "n_letters < 0.75 * word_chars", "n_letters > 0.92 * word_chars"
    ),
    LabelingRule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    LabelingRule(
        "short_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("capitals", "n_capitals > 0.5 * n_letters"),
    LabelingRule(
        "sentences", "n_sentence_ends NOT BETWEEN 0.005 * n_words AND 0.5 * n_words"
    ),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", "n_repeat_words > 0.4 * n_words"),
)


def text_signals(docs: DataFrame) -> DataFrame:
    """Compute quality signals for each document. All counts are 0 for null or empty text.

    * ``n_words``: words delimited by ASCII whitespace. ``word_chars``: their total code points.
    * ``n_symbols``: characters in ``SYMBOLS``.
    * ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``n_letters``: letters and combining marks. ``n_capitals``: uppercase letters.
    * ``n_plain_words``: alphabetic words, allowing ordinary punctuation.
    * ``n_short_words``: words of one to three letters, a proxy for function words.
    * ``n_sentence_ends``: full stops, question marks and exclamation marks.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = prepare_texts(docs).select(
        "doc_id",
        let(words(text), _word_signals).alias("words"),
        let(lines, lambda own: array(size(own), size(array_distinct(own)))).alias(
            "lines"
        ),
        let(regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""), _symbol_signals).alias(
            "signs"
        ),
    )
    signals = {
        "n_words": col("words.count"),
        "word_chars": col("words.chars"),
        "n_symbols": col("signs.symbols"),
        "n_dup_lines": col("lines")[0] - col("lines")[1],
        "n_repeat_words": col("words.repeated"),
        "n_lines": col("lines")[0],
        "n_letters": col("words.chars") - col("signs.non_letters"),
        "n_capitals": col("signs.capitals"),
        "n_plain_words": col("words.plain"),
        "n_short_words": col("words.short"),
        "n_sentence_ends": col("signs.sentence_ends"),
    }
    return stats.select(
        "doc_id", *(expr.cast("long").alias(name) for name, expr in signals.items())
    )


@dataclass(frozen=True)
class QualityScorer:
    """Scores documents using rule votes and a label model fitted to them.

    The texts are scanned once. Only their signals are materialized, and only vote pattern counts
    are shuffled. Rows are not deduplicated, so each duplicate contributes its own votes.
    """

    rules: Sequence[LabelingRule]
    votes: DataFrame
    model: LabelModel

    @classmethod
    def hold(
        cls, docs: DataFrame, rules: Sequence[LabelingRule] = RULES
    ) -> QualityScorer:
        """Apply ``rules`` to every document and fit a label model to the votes."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
        votes = materialize_and_clean_shuffles(text_signals(docs)).withColumn(
            "votes", array(*(r.vote() for r in rules))
        )
        pattern_counts = sorted(votes.groupBy("votes").count().collect())
        vote_matrix = np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, len(rules)
        )
        return cls(
            rules,
            votes,
            LabelModel.fit(vote_matrix, np.array([n for _, n in pattern_counts])),
        )

    def verdicts(self, min_probability: float = 0.5) -> DataFrame:
        """Return each document's signals, ``votes``, quality score and filter decision.

        ``quality`` is the probability that the document is good. ``base_failed`` marks texts
        rejected regardless of votes: those under ``MIN_WORDS`` words (including null and empty
        texts) and those with over ``MAX_REPEAT_PERCENT`` percent repeated words. ``kept`` is true
        for the remaining documents if ``quality`` is at least ``min_probability``.
        """
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
            "n_words"
        )
        scored = self.votes.withColumns(
            {
                "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
                "quality": self.model.probability(col("votes")),
            }
        )
        meets_threshold = col("quality") >= min_probability
        return scored.withColumn("kept", ~col("base_failed") & meets_threshold)

    def rule_report(self) -> DataFrame:
        """Return each rule's estimated accuracy and the log-odds weight of each vote."""
        rule_metrics = np.column_stack(
            [self.model.accuracies, self.model.weights]
        ).tolist()
        return create_local_df(
            self.votes.sparkSession,
            [
                (rule.name, *metrics)
                for rule, metrics in zip(self.rules, rule_metrics, strict=True)
            ],
            "rule string, accuracy double, if_against double, if_silent double, if_for double",
        )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Drop documents rejected by :meth:`QualityScorer.verdicts`, preserving all columns."""
    verdicts = QualityScorer.hold(docs, rules).verdicts(min_probability)
    return exclude_documents(docs, verdicts.where(~col("kept")))


def _word_signals(own: Column) -> Column:
    plain_word_pattern = (
        r"""^["'(\p{Pi}]?[a-z\p{L}\p{M}'’-]++["')\p{Pf}]?[.,;:!?]?["')\p{Pf}]?$"""
    )

    def is_short(word: Column) -> Column:
        return (length(word) <= 3) & word.rlike(r"^\p{L}+$")

    return struct(
        size(own).alias("count"),
        length(array_join(own, "")).alias("chars"),
        size(F.filter(own, lambda word: word.rlike(plain_word_pattern))).alias("plain"),
        size(F.filter(own, is_short)).alias("short"),
        let(shingles(own, REPEAT_WINDOW), _count_words_in_repeats).alias("repeated"),
    )


def _symbol_signals(signs: Column) -> Column:
    """Count character classes in text already stripped of a-z and whitespace to reduce scanning."""

    def count_chars(exclude_pattern: str) -> Column:
        return length(regexp_replace(signs, f"{exclude_pattern}+", ""))

    return struct(
        count_chars(f"[^{SYMBOLS}]").alias("symbols"),
        count_chars(r"[\p{L}\p{M}]").alias("non_letters"),
        count_chars(r"\P{Lu}").alias("capitals"),
        count_chars("[^.?!]").alias("sentence_ends"),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent, which avoids quadratic cost on long texts.
    """

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                [get(sorted_windows, i + offset)["text"] for offset in (-1, 1)]
            )

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    indexed = transform(
        windows, lambda text, i: struct(text.alias("text"), i.alias("start"))
    )
    hashes = transform(windows, lambda text: xxhash64(text))
    all_distinct = size(array_distinct(hashes)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(sort_array(indexed), count_covered_words)
    )
