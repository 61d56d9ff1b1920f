"""URL filter: rules where there are any, a character language model elsewhere.

Rules name hosts and paths to allow or to block. The URLs that they settle train
two Markov models over characters, one of accepted and one of rejected URLs. Any
other URL is judged by how much likelier the first model finds it than the second,
per character, against a limit set on URLs that training didn't see. All of it is
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.llm.columns import let
from hearthlog.llm.staging import staged

#: Characters that the models tell apart, a start and a catch-all included. With
#: windows of up to ORDER characters a model has at most 32**4 + 32**3 + ... rows,
#: about 30 MB, so it can be broadcast whatever the number of URLs.
LETTERS, DIGIT, OTHER, START = "abcdefghijklmnopqrstuvwxyz./-", "0", "~", "^"
ORDER = 4
#: Weight of the next shorter context, in observations.
PRIOR = 2.0
#: One in so many URLs is kept from training to set the limit.
HELD_OUT = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", LETTERS[:26]), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule (host and path in one) that fits, and its verdict."""
    ordered = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in reversed(ordered):
        domain, slash, rest = text.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def _windows(urls: DataFrame) -> DataFrame:
    """A row for each character of each URL: `gram`, the character after up to
    ORDER - 1 earlier ones."""
    address = F.lower(F.regexp_replace("url", "^.*?://", ""))
    folded = F.regexp_replace(F.regexp_replace(address, "[0-9]", DIGIT), f"[^{LETTERS[:-1]}0-]", OTHER)
    grams = let(F.concat(F.lit(START * (ORDER - 1)), folded), lambda s: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(s) - (ORDER - 1), F.lit(1))), lambda i: F.substring(s, i, F.lit(ORDER))))
    return urls.withColumn("gram", F.explode(grams))


def fit(labelled: DataFrame) -> DataFrame:
    """(gram, gain) of every window of 1 to ORDER characters in URLs (url, verdict):
    the log of how much likelier its last character is after the others in allowed
    URLs than in blocked ones. A context is smoothed by the next shorter one."""
    counts = _windows(labelled).groupBy("gram", "verdict").agg(F.count("*").alias("n"))
    sizes = F.explode(F.sequence(F.lit(1), F.lit(ORDER)))
    counts = counts.withColumn("size", sizes).withColumn("gram", F.expr("right(gram, size)"))
    seen = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0))
    grams = staged(counts.groupBy("size", "gram").agg(seen("allow").alias("yes"), seen("block").alias("no")), "grams")
    context = Window.partitionBy(F.expr("left(gram, size - 1)"))
    levels = []
    for size in range(1, ORDER + 1):
        level = grams.where(F.col("size") == size).withColumns({"all_yes": F.sum("yes").over(context), "all_no": F.sum("no").over(context)})
        if levels:
            shorter = levels[-1].select(F.col("gram").alias("ending"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no"))
            level = level.withColumn("ending", F.expr("substring(gram, 2)")).join(shorter, "ending")
        else:
            level = level.withColumns({"q_yes": F.lit(1 / 32), "q_no": F.lit(1 / 32)})
        chance = lambda kind: (F.col(kind) + PRIOR * F.col(f"q_{kind}")) / (F.col(f"all_{kind}") + PRIOR)
        levels.append(staged(level.select("gram", chance("yes").alias("p_yes"), chance("no").alias("p_no")), "level"))
    model = levels[0]
    for level in levels[1:]:
        model = model.union(level)
    return staged(model.select("gram", F.log(F.col("p_yes") / F.col("p_no")).alias("gain")), "model")


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(url, score) of distinct URLs: the mean gain over their characters, each in
    its longest context that the model has."""
    rows, gain = _windows(urls.select("url")), F.lit(0.0)
    for size in range(1, ORDER + 1):
        part = model.where(F.length("gram") == size).select(F.col("gram").alias(f"g{size}"), F.col("gain").alias(f"gain{size}"))
        rows = rows.join(F.broadcast(part), F.expr(f"right(gram, {size})") == F.col(f"g{size}"), "left")
        gain = F.coalesce(F.col(f"gain{size}"), gain)
    return rows.groupBy("url").agg(F.avg(gain).alias("score"))


def calibrate(scored: DataFrame) -> float:
    """The score that best parts allowed from blocked URLs (score, verdict), both
    kinds counting alike: the middle of the gap between two hundredths."""
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("yes"), F.count_if(F.col("verdict") == "block").alias("no"))
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    lost = F.coalesce(F.sum("yes").over(before), F.lit(0)) / F.sum("yes").over(everyone)
    found = F.coalesce(F.sum("no").over(before), F.lit(0)) / F.sum("no").over(everyone)
    gap = F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, F.col("bin"))
    best = bins.select("bin", ((gap + F.col("bin")) / 200).alias("limit"), (found - lost).alias("gain")).orderBy(F.desc("gain"), F.abs("bin"), "bin").first()
    return best["limit"] if best and best["gain"] is not None else float("-inf")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add host, path, rule, score and verdict (allow or block) to pages (url);
    columns with these names are replaced.

    `rules` are pairs of a verdict and a host with a path, such as ("allow",
    "example.org/en/"). A rule fits its host and all subdomains, if the path starts
    with the rule's; the longest that fits decides. Where none fits, the models do.
    If the rules settle no URL to allow or none to block, there is nothing to
    compare and such URLs are allowed, as are null URLs. Equal URLs are judged
    alike.
    """
    added = ("host", "path", "rule", "score", "verdict")
    kept = [c for c in pages.columns if c not in added]
    url = pages.select(*kept).withColumn("_url", F.coalesce(F.col("url").cast("string"), F.lit("")))
    host, path = host_and_path(F.col("_url"))
    parsed = url.withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parsed.withColumns({"rule": rule, "verdict": verdict})
    urls = staged(ruled.groupBy(F.col("_url").alias("url")).agg(F.first("verdict").alias("verdict")), "urls")
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    model = fit(urls.where(F.col("verdict").isNotNull() & ~held))
    scored = staged(score(urls, model), "scores")
    limit = calibrate(scored.join(urls.where(F.col("verdict").isNotNull() & held), "url"))
    judged = ruled.join(scored.select(F.col("url").alias("_url"), "score"), "_url", "left")
    by_model = F.when(F.coalesce("score", F.lit(0.0)) < limit, "block").otherwise("allow")
    return judged.select(*kept, "host", "path", "rule", "score", F.coalesce("verdict", by_model).alias("verdict"))
