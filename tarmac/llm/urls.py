"""URL filtering: host and path rules, and a character model for the URLs no rule decides.

Rules allow or block a host with all its subdomains below a path; the longest rule that
fits decides.  The URLs the rules decide train two character models, one of allowed and
one of blocked URLs, with contexts of up to five characters and Witten-Bell smoothing from
longer to shorter contexts.  Any other URL is judged by the mean difference of the two
log-likelihoods per character, against a threshold midway (in standard deviations)
between allowed and blocked training URLs.

A model knows the URLs it was trained on too well to tell how it will score others.  So the
training URLs are split in two halves with models of their own; each is scored by those of
the other half, and all other URLs by the mean of both.

The models know every character as it is and grow with the URLs, so they are shuffled to
the URLs they judge, one row for each run of characters.  A null URL, or one
without ``://``, has an empty host and path; where nothing speaks against it, a URL is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import ascii_lower, stored
from tarmac.sources.tables import read_table

# What the corpus takes and leaves, as host and path prefix.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SIDES = ("allow_0", "block_0", "allow_1", "block_1")  # the training URLs by verdict and half
GRAM = 6  # a character and the five before it
START, END = "\u0002", "\u0003"  # the edges of a URL, as characters that URLs do not have


def host_of(url: Column) -> Column:
    """A-Z lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """The text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, else null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, below = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + below)
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def _grams(parts: DataFrame) -> DataFrame:
    """row, side and gram, for every character of host and path and for their end."""
    text = F.concat("host", "path")
    whole = F.concat(F.lit(START * (GRAM - 1)), ascii_lower(text), F.lit(END))
    joined = lambda left, right, skip: F.zip_with(
        F.slice(left, F.lit(1), F.size(right) - skip), F.slice(right, F.lit(skip + 1), F.size(right) - skip), lambda a, b: F.concat(a, b)
    )
    runs = parts.filter(text != "").select("row", "side", F.split(whole, "").alias("one"))
    runs = runs.select("row", "side", joined(F.col("one"), F.col("one"), 1).alias("two"))
    runs = runs.select("row", "side", "two", joined(F.col("two"), F.col("two"), 2).alias("four"))
    return runs.select("row", "side", F.explode(joined(F.col("four"), F.col("two"), 4)).alias("gram"))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio_0, ratio_1): log P(last character | those before) under a half's allowed model less its blocked one.

    ``grams`` has gram and SIDES: how often each occurs in the training URLs of each side, 0
    where it occurs in other URLs only.
    """
    # The larger class counts for no more than the smaller; otherwise its model is surer of itself, and anything
    # new to both would look like the smaller class.
    weights = grams.agg(*(F.sum(s).alias(s) for s in SIDES)).first().asDict()
    least = min((n for n in weights.values() if n), default=0)
    grams = grams.withColumns({s: F.col(s) * (least / n if n else 0.0) for s, n in weights.items()})
    ending = lambda size: grams.groupBy(F.substring("gram", GRAM - size + 1, size).alias("gram")).agg(*(F.sum(s).alias(s) for s in SIDES))
    characters = ending(1)
    totals = characters.agg(*(F.sum(s).alias(s) for s in SIDES), F.count("*").alias("kinds")).first()
    model = characters.select("gram", *(((F.col(s) + 1) / ((totals[s] or 0) + totals["kinds"] + 1)).alias(f"p_{s}") for s in SIDES))
    for size in range(2, GRAM + 1):
        context = Window.partitionBy("context")
        counts = ending(size).withColumns({"context": F.substring("gram", 1, size - 1), "shorter": F.substring("gram", 2, size - 1)})
        for s in SIDES:
            followers = F.sum((F.col(s) > 0).cast("int")).over(context) + 1
            counts = counts.withColumns({f"seen_{s}": F.sum(s).over(context), f"followers_{s}": followers})
        joined = counts.join(model.withColumnRenamed("gram", "shorter").hint("merge"), "shorter")
        smoothed = lambda s: (F.col(s) + F.col(f"followers_{s}") * F.col(f"p_{s}")) / (F.col(f"seen_{s}") + F.col(f"followers_{s}"))
        model = joined.select("gram", *(smoothed(s).alias(f"p_{s}") for s in SIDES))
    return model.select("gram", *((F.log(f"p_allow_{h}") - F.log(f"p_block_{h}")).alias(f"ratio_{h}") for h in (0, 1)))


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """page_id, host, path, rule, score (null without text) and verdict, one row per input row."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("rule", deciding_rule(F.col("host"), F.col("path"), rules))
    ruled = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")]
    side = F.concat(ruled, F.lit("_"), F.pmod(F.xxhash64("host", "path"), F.lit(2)))
    # Numbered once and written, so that rows which repeat each other stay apart.
    parts = stored(parts.withColumns({"ruled": ruled, "side": side, "row": F.monotonically_increasing_id()}), "urls_parts")
    grams = _grams(parts)
    counts = grams.groupBy("gram").agg(*(F.count(F.when(F.col("side") == s, 1)).alias(s) for s in SIDES))
    ratios = stored(_log_ratios(stored(counts, "urls_counts")), "urls_model")
    unseen = F.when(F.col("side").endswith("_0"), F.col("ratio_1")).when(F.col("side").endswith("_1"), F.col("ratio_0"))
    ratio = F.coalesce(unseen, (F.col("ratio_0") + F.col("ratio_1")) / 2)
    # Both sides are shuffled, so that a gram most URLs have can be split among tasks.
    scores = grams.join(ratios.hint("merge"), "gram").groupBy("row").agg(F.avg(ratio).alias("score"))
    scored = stored(parts.join(scores.hint("merge"), "row", "left"), "urls_scores")
    sides = {
        r["ruled"]: (r["mean"], r["spread"] or 1e-9)
        for r in scored.filter("ruled IS NOT NULL AND score IS NOT NULL")
        .groupBy("ruled").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()
    }
    if len(sides) == 2:
        (allow, allow_spread), (block, block_spread) = sides["allow"], sides["block"]
        threshold = (allow * block_spread + block * allow_spread) / (allow_spread + block_spread)
        by_model = F.when(F.col("score") < threshold, "block").otherwise("allow")
    else:
        by_model = F.lit("allow")  # rules of one kind only teach no difference
    return scored.select("page_id", "host", "path", "rule", "score", F.coalesce("ruled", by_model).alias("verdict"))


def urls_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judged_urls(read_table(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")
