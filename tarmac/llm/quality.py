"""Document quality by weak supervision.

Several simple rules look at each text and vote that it is good, that it is bad, or
abstain.  No rule is trusted by itself: expectation-maximisation over the votes of the
whole corpus estimates how often each rule gives each vote on good and on bad texts,
and a text is judged by the posterior probability that it is good.  No labels are used.

The votes of a corpus are summed up as counts per combination of votes, at most
3 ** len(RULES) rows whatever the corpus, and only those reach the driver.

Words are runs of characters other than blank, tab, line feed, vertical tab, form feed
and carriage return.  A null or empty text has no words, so the base rules reject it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
EM_ROUNDS = 50

# What prose seldom has: signs alone between blanks, the same sign twice in a row, words in capitals.
ODDITIES = r"(?<![^ \t-\r])[^\p{L}\p{N} \t-\r]+(?![^ \t-\r])|([!?#*$%&|<>=~^])\1|(?<!\p{L})\p{Lu}{3,}(?!\p{L})"

# Each rule: a ratio of two measures, the ratio up to which it votes good, and the one from which it
# votes bad; in between, or when the text has nothing to measure, it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.2),
    "oddities": ("n_oddities", "n_words", 0.03, 0.15),
    "capitals": ("n_capitals", "word_chars", 0.15, 0.3),
    "repeats": ("n_repeat_words", "n_words", 0.05, 0.3),
    "echoes": ("n_echoes", "n_words", 0.05, 0.2),
    "lines": ("n_dup_lines", "n_lines", 0.1, 0.4),
    "word_length": ("word_chars", "n_words", 8.0, 12.0),
}
# What is assumed before any text is seen: the share of good texts, how often a rule that votes calls
# a good and a bad text bad, and how much this weighs as a share of the corpus.
PRIOR_GOOD, PRIOR_FALSE_ALARM, PRIOR_HIT, PRIOR_WEIGHT = 0.8, 0.002, 0.2, 0.02


def _neighbours(values: Column, distance: int, merge: Callable[[Column, Column], Column]) -> Column:
    """merge(values[i], values[i + distance]) for every i that has such a partner."""
    n = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(distance + 1), n), merge)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each text, one row per input row.

    n_repeat_words counts the words inside windows of 8 words that occur twice or more.
    Hashes of longer runs of words are built by doubling.  Two equal windows of 8 words
    hold five equal pairs of 4-word runs, so only texts with that many go on to the
    8-word windows; there, sorted with their positions, equal windows are neighbours.
    A text thus costs n log n however often it repeats itself.  Each step is its own
    projection, so that arrays used twice are computed once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    df = docs.select("doc_id", text.alias("text"), trimmed.alias("trimmed"))
    df = df.select(
        "doc_id",
        F.regexp_replace("text", "[^A-Z#*$%&|<>]+", "").alias("marks"),
        F.regexp_count("text", F.lit(ODDITIES)).cast("long").alias("n_oddities"),
        F.when(F.col("trimmed") != "", F.split("trimmed", r"[ \t-\r]+")).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    df = df.select(
        "doc_id",
        "n_oddities",
        F.char_length(F.regexp_replace("marks", "[A-Z]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace("marks", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.char_length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("run"),
    )
    passed = ["doc_id", "n_oddities", "n_symbols", "n_capitals", "word_chars", "n_lines", "n_dup_lines"]
    echoes = F.filter("run", lambda h, i: h == F.get(F.col("run"), i + 1))
    df = df.select(*passed, F.size("run").cast("long").alias("n_words"), F.size(echoes).cast("long").alias("n_echoes"), "run")
    passed += ["n_words", "n_echoes"]
    for span in (1, 2):
        df = df.select(*passed, _neighbours(F.col("run"), span, lambda a, b: F.xxhash64(a, b)).alias("run"))
    df = df.select(*passed, F.when(F.size("run") - F.size(F.array_distinct("run")) >= 5, F.col("run")).alias("run"))
    df = df.select(*passed, _neighbours(F.col("run"), 4, lambda a, b: F.xxhash64(a, b)).alias("run"))
    placed = F.sort_array(F.transform("run", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.select(*passed, F.when(F.size(F.array_distinct("run")) < F.size("run"), placed).alias("placed"))
    pairs = _neighbours(F.col("placed"), 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    df = df.select(*passed, starts.alias("starts"))
    covered = F.aggregate(
        _neighbours(F.col("starts"), 1, lambda a, b: F.least(b - a, F.lit(8))), F.lit(8), lambda total, new: total + new
    )
    return df.select(*passed, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def votes() -> dict[str, Column]:
    """One column per rule: true for bad, false for good, null where the rule abstains."""
    out = {}
    for name, (part, whole, good, bad) in RULES.items():
        ratio = F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
        out[name] = F.when(ratio >= bad, True).when(ratio <= good, False)
    return out


def fit(counts: dict[tuple[bool | None, ...], int]) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over the number of texts with each combination of votes.

    Returns the share of good texts and, per rule, how often its votes call a good and a
    bad text bad.  The assumptions above count as PRIOR_WEIGHT of a corpus, so a corpus
    without bad texts does not make the method split the good ones in two.
    """
    extra = PRIOR_WEIGHT * sum(counts.values()) + 1e-9
    good, rates = PRIOR_GOOD, [(PRIOR_FALSE_ALARM, PRIOR_HIT)] * len(RULES)
    for _ in range(EM_ROUNDS):
        weight = [extra * PRIOR_GOOD, extra * (1 - PRIOR_GOOD)]
        bad_votes = [[extra * PRIOR_FALSE_ALARM, extra * PRIOR_HIT] for _ in RULES]
        all_votes = [[extra, extra] for _ in RULES]
        for combination, n in counts.items():
            p = 1 / (1 + math.exp(-_log_odds(combination, good, rates)))
            for side, share in enumerate((p * n, (1 - p) * n)):
                weight[side] += share
                for rule, vote in enumerate(combination):
                    if vote is not None:
                        all_votes[rule][side] += share
                        bad_votes[rule][side] += share * vote
        good = weight[0] / sum(weight)
        rates = [(b[0] / a[0], b[1] / a[1]) for a, b in zip(all_votes, bad_votes)]
    return good, rates


def _evidence(false_alarm: float, hit: float) -> tuple[float, float]:
    """What a bad and a good vote add to the log-odds of a good text."""
    return math.log(false_alarm / hit), math.log((1 - false_alarm) / (1 - hit))


def _log_odds(combination, good: float, rates) -> float:
    total = math.log(good / (1 - good))
    for vote, rate in zip(combination, rates):
        if vote is not None:
            total += _evidence(*rate)[0 if vote else 1]
    return total


def judged(docs: DataFrame) -> DataFrame:
    """The measures of every text with base_failed, the probability that it is good, and kept."""
    measures = stored(measured(docs), "quality_measures")
    ballots = votes()
    counted = measures.groupBy(*(v.alias(k) for k, v in ballots.items())).count().collect()
    good, rates = fit({tuple(row)[:-1]: row["count"] for row in counted})
    log_odds = F.lit(math.log(good / (1 - good)))
    for vote, rate in zip(ballots.values(), rates):
        bad_vote, good_vote = _evidence(*rate)
        log_odds += F.when(vote, bad_vote).when(~vote, good_vote).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    probability = 1 / (1 + F.exp(-log_odds))
    return measures.select(
        "*",
        failed.alias("base_failed"),
        probability.alias("p_good"),
        (~failed & (probability >= 0.5)).alias("kept"),
    )


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts it rests on."""
    return judged(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents judged good, all columns as they are."""
    kept = judged(docs).filter("kept").select("doc_id").distinct().hint("merge")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
