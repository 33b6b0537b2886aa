"""URL filters: explicit rules first, a character language model for the rest.

URLs that a rule allows or blocks are the samples of two Markov models over
characters.  A character's probability after the two before it is smoothed by
interpolation: a context gives way to its shorter form in proportion to how
little it was seen.  A URL without a rule is judged by the difference of its
log-likelihoods under both models per character, against a threshold set
between the mean differences of the two samples.

Characters are reduced to 40 classes, so the models have at most 64,000 entries
whatever the input and can be broadcast.  They are counted over all sampled URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.common import read_text_table, text_rows

#: Character classes: these, and one for all others at index 0, which also pads the start.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789.-/"
SIZE = len(ALPHABET) + 1

#: Rules of the ready-made job: host with path prefix, and verdict.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in small letters, and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path begins the URL's."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def trigram_codes(text: Column) -> Column:
    """A number for each character with the two before it; none for an empty text."""
    letters = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(lower_ascii(text), ""))
    codes = F.concat(F.array(F.lit(0), F.lit(0)), F.transform(letters, lambda c: F.position(c, F.lit(ALPHABET))))
    three = F.arrays_zip(codes.alias("a"), F.slice(codes, 2, F.size(codes)).alias("b"), F.slice(codes, 3, F.size(codes)).alias("c"))
    return F.transform(F.slice(three, 1, F.size(codes) - 2), lambda x: (x["a"] * SIZE + x["b"]) * SIZE + x["c"])


def likelihood_ratios(sampled: DataFrame) -> DataFrame:
    """``(id, ratio)``: the log-likelihood difference of every trigram code.

    ``sampled`` holds ``codes`` and ``accepted``.  The probability of a character
    mixes its share after two characters, after one, and a uniform share; a
    context weighs by how often it was seen against its number of successors.
    """
    seen = sampled.select("accepted", F.explode("codes").alias("id")).groupBy("id")
    seen = seen.agg(*(F.count(F.when(F.col("accepted") == flag, 1)).alias(name) for name, flag in (("good", True), ("bad", False))))
    grid = sampled.sparkSession.range(SIZE**3).join(seen, "id", "left").fillna(0, ["good", "bad"])
    grid = grid.withColumns({"ab": F.expr(f"id div {SIZE}"), "bc": F.expr(f"id % {SIZE**2}"), "b": F.expr(f"id div {SIZE} % {SIZE}")})
    logs = []
    for n in ("good", "bad"):
        over = lambda value, by: F.sum(value).over(Window.partitionBy(by))
        grid = grid.withColumn(f"{n}_bc", over(F.col(n), "bc"))
        after_b, kinds_b = over(F.col(n), "b"), over((F.col(f"{n}_bc") > 0).cast("double"), "b") / SIZE
        short = (F.col(f"{n}_bc") + (kinds_b + 1) / SIZE) / (after_b + kinds_b + 1)
        grid = grid.withColumn(f"{n}_short", short)
        after_ab, kinds_ab = over(F.col(n), "ab"), over((F.col(n) > 0).cast("double"), "ab")
        logs.append(F.log((F.col(n) + (kinds_ab + 1) * F.col(f"{n}_short")) / (after_ab + kinds_ab + 1)))
    return grid.select("id", (logs[0] - logs[1]).alias("ratio"))


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, score, verdict`` for each row.

    ``verdict`` is the rule's, else ``allow`` if the score reaches the
    threshold and ``block`` below it.  ``score`` is the mean difference per
    character of host and path, 0 for an empty or null URL.  Without samples of
    both kinds the threshold is 0.  Repeated and null ids keep a row each.
    """
    host, path = url_parts(F.col("url"))
    urls = text_rows(pages, page_id=id_col, url=url_col).select("row", "page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"])
    urls = urls.withColumns({"accepted": allowed, "codes": trigram_codes(F.concat("host", "path"))})

    ratios = F.broadcast(likelihood_ratios(urls.where("rule IS NOT NULL").select("accepted", "codes")))
    kept = ["row", "page_id", "host", "path", "rule", "accepted"]
    scored = urls.select(*kept, F.explode_outer("codes").alias("id")).join(ratios, "id", "left").groupBy(*kept).agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score"))
    spread = lambda flag: [f(F.when(F.col("accepted") == flag, F.col("score"))) for f in (F.avg, F.stddev_pop)]
    (good, good_sd), (bad, bad_sd) = spread(True), spread(False)
    between = (good * (bad_sd + 1e-9) + bad * (good_sd + 1e-9)) / (good_sd + bad_sd + 2e-9)
    threshold = scored.where("rule IS NOT NULL").agg(F.coalesce(between, F.lit(0.0))).scalar()
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    by_rule = F.when(F.col("accepted"), "allow").when(~F.col("accepted"), "block")
    return scored.select("page_id", "host", "path", "rule", "score", F.coalesce(by_rule, by_model).alias("verdict"))


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the URL of every page by ``RULES`` and the models learned from them."""
    return filter_urls(read_text_table(spark, folder, "pages"), RULES)
