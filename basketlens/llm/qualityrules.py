"""Drop poor documents by rules whose cutoffs come with a guarantee on how many good ones they reject.

A cutoff is only used if good documents labelled by people show, by an exact binomial test, that it rejects at most
a stated share of good documents. Each rule is tested from its mildest cutoff on and stops at the first that fails,
which needs no correction; the error level is divided over the rules and strata.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import in_text, stored

SEPARATORS = r"[\x20\x09-\x0D]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """Reject documents whose `measure`, a SQL expression over the text counts, is above a cutoff; mildest first."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / n_words", (1.0, 0.5, 0.3, 0.2, 0.1, 0.05)),
    Rule("repeated_lines", "n_dup_lines / n_lines", (0.8, 0.6, 0.5, 0.4, 0.3)),
    Rule("repeated_words", "n_repeat_words / n_words", (0.45, 0.4, 0.3, 0.2, 0.1)),
    Rule("capitals", "n_capitals / word_chars", (0.9, 0.7, 0.5, 0.3, 0.2)),
    Rule("long_words", "word_chars / n_words", (30.0, 20.0, 15.0, 12.0)),
)
# Short, middling and long documents are judged apart: shares vary more in short ones.
STRATUM = "case when n_words < 200 then 'short' when n_words < 1000 then 'middling' else 'long' end"
STRATA = 3


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and hand it to `use`, whatever number of times that refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many of an array's words lie in a run of `size` words that occurs at least twice in it."""
    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(size), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"])

    def repeated(runs: Column) -> Column:
        same = lambda i, j: F.get(runs, i)["run"] == F.get(runs, j)["run"]
        return F.filter(F.transform(runs, lambda r, i: F.when(
            F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)), r["at"])), F.isnotnull)

    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))).alias("run"), i.alias("at")))
    return let(F.sort_array(runs), lambda r: let(F.sort_array(repeated(r)), covered))


def text_counts(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The counts that the rules are made of, for every whole text."""
    text = F.col("text")
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    words = F.filter(F.split("text", SEPARATORS), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.select(F.struct(*carried).alias("carried"), in_text().alias("text")).select(
        "carried",
        let(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("unlike"))).alias("l"),
        (F.length(text) - without(" \t\n\x0b\x0c\r")).alias("word_chars"), without("#*$%&|<>").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"))
    return found.select("carried", F.col("w.n_words").cast("long").alias("n_words"), F.col("word_chars").cast("long"),
                        F.col("n_symbols").cast("long"), (F.col("l.n") - F.col("l.unlike")).cast("long").alias("n_dup_lines"),
                        F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"), F.col("l.n").alias("n_lines"), "n_capitals")


def rejects_few(rejected: int, total: int, share: float, error: float) -> bool:
    """Whether `rejected` of `total` good documents prove, at level `error`, that less than `share` are rejected."""
    if rejected >= share * total:
        return False
    term = tail = exp(lgamma(total + 1) - lgamma(rejected + 1) - lgamma(total - rejected + 1)
                      + rejected * log(share) + (total - rejected) * log1p(-share))
    for k in range(rejected, 0, -1):
        term *= k * (1 - share) / ((total - k + 1) * share)
        tail += term
        if term < 1e-12 * tail:
            break
    return tail <= error


def certified_cutoffs(good: DataFrame, rules: tuple[Rule, ...], share: float, error: float) -> dict[str, dict[str, float]]:
    """The strictest cutoff per stratum and rule that keeps its promise on the good documents; none where none does."""
    row = good.groupBy("stratum").agg(F.count("*").alias("total"), *(
        F.count_if(F.expr(rule.measure) > cutoff).alias(f"{rule.name}_{i}")
        for rule in rules for i, cutoff in enumerate(rule.cutoffs)))
    level, found = error / (len(rules) * STRATA), {}
    for counts in row.collect():
        found[counts["stratum"]] = chosen = {}
        for rule in rules:
            for i, cutoff in enumerate(rule.cutoffs):
                if not rejects_few(counts[f"{rule.name}_{i}"], counts["total"], share, level):
                    break
                chosen[rule.name] = cutoff
    return found


def keep_good_documents(docs: DataFrame, labels: DataFrame, share: float = 0.005, error: float = 0.05,
                        rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Decide for every document whether to keep it.

    Documents of fewer than 50 words, or with more than half of their words in repeated runs of three, fail outright
    (`base_failed`). The others are rejected where they pass a cutoff that, at confidence 1 - `error` over all rules
    and strata, rejects at most `share` of the good documents in `labels` (`doc_id`, `quality` 1 for good); with too
    few labels for a proof a rule stays unused. Returns the columns of `docs` except `text`, with the counts,
    `base_failed`, `kept` and `failed_rules` added or replaced. NULL texts have no words and fail.
    """
    made = [*COUNTS, "base_failed", "kept", "failed_rules"]
    carried = [c for c in docs.columns if c not in ("text", *made)]
    counted = stored(text_counts(docs, carried), "text-counts").withColumn("stratum", F.expr(STRATUM)).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    known = labels.filter("quality = 1").select("doc_id").distinct()
    good = counted.filter("not base_failed").withColumn("doc_id", F.col("carried.doc_id")).join(known, "doc_id", "left_semi")
    cutoffs = certified_cutoffs(good, rules, share, error)
    failed = F.array_compact(F.array(*(
        F.when((F.col("stratum") == stratum) & (F.expr(rule.measure) > chosen[rule.name]), rule.name)
        for stratum, chosen in sorted(cutoffs.items()) for rule in rules if rule.name in chosen))).cast("array<string>")
    return counted.withColumn("failed_rules", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(failed)).select(
        "carried.*", *COUNTS, "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")
