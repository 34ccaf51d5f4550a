"""Quality rules for documents and for the hosts they come from, in built-in column expressions only."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.llm.scratch import rest, stored

WINDOW = 8
FEWEST_WORDS = 20
# A document fails a rule where the share, in percent of its words or lines, is larger.
REPEATED_WORDS = 30
SYMBOLS = 10
REPEATED_LINES = 30
# Word lengths, on average, that prose keeps between.
WORD_LENGTHS = (2, 14)
# Where more of a host's documents fail a rule than this, after shrinking, the limits hold as they are.
HOST_LIMIT = 0.5
# How many times the limits a document of the cleanest hosts may reach.
MOST_LENIENT = 5.0


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  host_column: str = "source", host_limit: float = HOST_LIMIT) -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    `base_failed`, `kept`, then `host`, `host_rate` (its shrunk failure rate) and `failed_rules`.
    A document that is too short or repeats itself goes. One that fails another rule goes if it is
    further over the limit than its host's rate allows: twice the limit at half of `host_limit`, three
    times at a third, five times at most. Documents that fail no rule always stay.

    A null text has no words and goes. Documents with a null host are judged as one host. Repeated
    rows are judged alike, and each counts in its host's rate."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(host_column).cast("string").alias("host"),
                       figures(F.col(text_column)).alias("q"))
    rows = stored(rows, "rules")
    judged = with_host_rate(rows, "host", F.size("q.failed_rules") > 0, "host_rate")
    return judged.select(
        "doc_id", *[f"q.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")],
        (F.col("q.excess") <= leniency(F.col("host_rate"), host_limit)).alias("kept"), "host", "host_rate", "q.failed_rules")


def keep_good_documents(docs: DataFrame, text_column: str = "text", host_column: str = "source",
                        host_limit: float = HOST_LIMIT) -> DataFrame:
    """The rows of `docs` that `quality_rules` keeps, with their columns as they are."""
    own = rest(docs.columns, ["excess"])
    rate = rest(docs.columns, ["host", "rate"])
    # An excess that can't be null needs no null check, for which Spark would work it out once more.
    rows = docs.withColumn(own, F.coalesce(_let(figures(F.col(text_column)), lambda q: q["excess"]), F.lit(math.inf)))
    judged = with_host_rate(rows, host_column, F.col(own) > 1, rate)
    return judged.where(F.col(own) <= leniency(F.col(rate), host_limit)).select(*[F.col(f"`{c}`") for c in docs.columns])


def leniency(host_rate: Column, host_limit: float) -> Column:
    """How many times a rule's limit a host's documents may reach: the fewer of them fail, the more."""
    return F.when(host_rate * MOST_LENIENT <= host_limit, MOST_LENIENT).otherwise(F.greatest(F.lit(1.0), host_limit / host_rate))


def with_host_rate(rows: DataFrame, host: str, failed: Column, name: str) -> DataFrame:
    """Add each host's failure rate, shrunk towards the rate of all hosts.

    The counts are those of a beta prior whose mean and variance are the hosts' own, so a host with few
    documents stays near the common rate and a large one keeps its own."""
    key = rest(rows.columns, ["host", "key"])
    named = F.concat(F.lit("="), F.col(f"`{host}`").cast("string"))
    hosts = rows.select(F.coalesce(named, F.lit("")).alias(key), failed.cast("long").alias("failed"))
    hosts = stored(hosts.groupBy(key).agg(F.count("*").alias("n"), F.sum("failed").alias("failed")), "hosts")
    share = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("failed"), F.sum("n"), F.var_samp(share), F.avg(1 / F.col("n"))).first()
    mean = (total[0] or 0) / max(1, total[1] or 0)
    noise = mean * (1 - mean) * (total[3] or 1)
    between = max((total[2] or 0) - noise, 1e-6)
    weight = max(1.0, mean * (1 - mean) / between - 1)
    hosts = hosts.select(key, ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias(name))
    return rows.withColumn(key, F.coalesce(named, F.lit(""))).join(hosts, key, "left").drop(key)


def figures(text: Column) -> Column:
    """What the rules need to know of a text, as one struct."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(F.struct(words.alias("words"), lines.alias("lines")), lambda t: _let(
        F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(t["words"], "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(t["lines"]).alias("n_lines"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(t["words"]).alias("n_repeat_words"),
        ), _judged))


def _judged(f: Column) -> Column:
    n = f["n_words"]
    short, repeats = n < FEWEST_WORDS, 100 * f["n_repeat_words"] > REPEATED_WORDS * n
    rules = {
        "short": short,
        "repeated words": repeats,
        "symbols": 100 * f["n_symbols"] > SYMBOLS * n,
        "repeated lines": 100 * f["n_dup_lines"] > REPEATED_LINES * f["n_lines"],
        "word length": ~f["word_chars"].between(WORD_LENGTHS[0] * n, WORD_LENGTHS[1] * n),
    }
    # The largest figure as a multiple of its limit; above 1 a rule is failed.
    excess = F.when(short | repeats, math.inf).otherwise(F.greatest(
        100 * f["n_symbols"] / (SYMBOLS * n), 100 * f["n_dup_lines"] / (REPEATED_LINES * f["n_lines"]),
        WORD_LENGTHS[0] * n / f["word_chars"], f["word_chars"] / (WORD_LENGTHS[1] * n)))
    failed = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return F.struct(*[f[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    (short | repeats).alias("base_failed"), failed.alias("failed_rules"), excess.alias("excess"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of eight words that the text has more than once.

    Runs are compared by a 64-bit hash. Only a text that has equal runs sorts them to find where they lie."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in (1, 2, 4):
        hashes = _let(hashes, _doubled(step))
    runs = _let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0))))
    return _let(runs, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(_covered(hashes)))


def _doubled(step: int) -> Callable[[Column], Column]:
    """From hashes of runs of `step` words to those of runs twice as long."""
    return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _covered(hashes: Column) -> Column:
    """Words under the runs whose hash occurs again."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(runs: Column) -> Column:
        near = lambda k: F.get(runs, k)["h"]
        return F.array_sort(F.transform(
            F.filter(runs, lambda run, k: F.coalesce(near(k - 1) == run["h"], F.lit(False)) | F.coalesce(near(k + 1) == run["h"], F.lit(False))),
            lambda run: run["i"]))

    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return _let(placed, lambda runs: F.aggregate(
        again(runs), none,
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"]))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]
