"""Find personal data in texts: well-formed identifiers first, then others that stand where those usually stand.

E-mail addresses, IP addresses, card and phone numbers in their usual forms are the seeds. The words around them are
lexical patterns such as "call me at _". Patterns and the identifier-like values found in them form a graph. A pattern whose values
are mostly known ones of a kind is trusted, what it holds besides becomes known as well, and so on until no pattern
is added. Everything is computed by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import in_text, row_key, spread_again, stored

KINDS = ("email", "ip", "card", "phone")

# What each kind looks like. No character is tried twice from the same start, so long texts cost no more than their length:
# a name or number is taken from its first character (or from the end of the match before it) and never given back.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A shorter test that every text with an identifier of the kind passes.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}

# Anything like an identifier: a token with a digit or an @, and the groups of digits that follow it.
LOOSE = r"(?<![\p{L}0-9._%+@:-])(?=[\p{L}._%+:-]*+[0-9@])[\p{L}0-9._%+@:-]++(?:\)?[ ]\(?[0-9][0-9._-]*+(?![\p{L}0-9@]))*+"

SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def _spans(pieces: Column, values: Column) -> Column:
    """Place the matches of a pattern: `pieces` is the text between them. Keeps some text around each one."""
    def add(placed: Column, i: Column) -> Column:
        piece, value = F.get(pieces, i - 1), F.get(values, i - 1)
        start = placed["at"] + F.length(piece)
        end = start + F.length(value)
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), F.substring(piece, -80, 80).alias("before"),
                        F.substring(F.get(pieces, i), 1, 40).alias("after"))
        return F.struct(end.alias("at"), F.concat(placed["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    placed = F.aggregate(F.sequence(F.lit(1), F.size(values)), start, add, lambda x: x["spans"])
    return F.when(F.size(values) > 0, placed).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number's check digit is right: from the end, every second digit counts twice."""
    digits = F.split(F.reverse(_digits(value)), "(?<=[0-9])(?=[0-9])")
    counted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    n = F.length(_digits(value))
    return n.between(16, 19) & F.when(n.between(16, 19), _luhn(value)) if kind == "card" else n.between(8, 15)


def _options(value: Column) -> Column:
    """The kinds, by number, that an unusual form may still be of, such as a phone number without its country."""
    n, plain = F.length(_digits(value)), ~value.rlike(r"[\p{L}@]")
    fits = (value.rlike(r"[\p{L}0-9]@[\p{L}0-9]"), value.rlike(r"^[0-9A-Fa-f]*+(?:[.:][0-9A-Fa-f]*+){3,}+$"),
            plain & n.between(12, 19), plain & n.between(6, 15))
    return F.array_compact(F.array(*(F.when(fit, i) for i, fit in enumerate(fits))))


def _patterns(span: Column) -> Column:
    """The two words before an identifier, and the words on its two sides; without a word there is no pattern."""
    word = r"[\p{L}]++[^\s\p{L}]*+"
    two = F.lower(F.regexp_extract(span["before"], rf"(?:^|\s)({word}\s+{word})\s+[^\s\p{{L}}0-9]*$", 1))
    one = F.lower(F.regexp_extract(span["before"], rf"(?:^|\s)({word})\s+[^\s\p{{L}}0-9]*$", 1))
    following = F.lower(F.regexp_extract(span["after"], rf"^[^\s\p{{L}}0-9]*\s+([\p{{L}}]++)", 1))
    both = F.when((one != "") & (following != ""), F.concat(one, F.lit(" _ "), following))
    return F.array_compact(F.array(F.when(two != "", F.concat(F.regexp_replace(two, r"\s+", " "), F.lit(" _"))), both))


def _scan(docs: DataFrame) -> DataFrame:
    """One pass over the texts: the seeds of every kind and all identifier-like values with their patterns."""
    forms, hints = FORMS | {"loose": LOOSE}, HINTS | {"loose": "[0-9@]"}
    text = F.col("text")
    parts = docs.select("key", "carried", *(
        F.when(text.rlike(hints[k]), make).alias(f"{name}_{k}")
        for k in forms for name, make in (("between", F.split(text, forms[k], -1)), ("values", F.regexp_extract_all(text, F.lit(forms[k]), F.lit(0))))))
    placed = parts.select("key", "carried", *(F.coalesce(_spans(F.col(f"between_{k}"), F.col(f"values_{k}")), F.array().cast(f"array<{SPAN}>")).alias(k) for k in forms))

    def seeds(number: int, kind: str) -> Column:
        return F.transform(F.filter(kind, lambda s: _is_valid(kind, s["value"])), lambda s: F.struct(
            F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.array().cast("array<int>").alias("options"), _patterns(s).alias("patterns")))

    def trimmed(s: Column) -> Column:
        value = F.ltrim(s["value"], F.lit(".:%-_"))
        start = s["start"] + F.length(s["value"]) - F.length(value)
        value = F.rtrim(value, F.lit(".:%+-_"))
        return F.struct(F.lit(None).cast("int").alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                        _options(value).alias("options"), _patterns(s).alias("patterns"))

    return placed.select("key", "carried", F.concat(*(seeds(i, k) for i, k in enumerate(KINDS))).alias("seeds"), F.filter(F.transform("loose", trimmed), lambda s: F.size(s["patterns"]) > 0).alias("loose"))


def _sure(known: Column, total: Column, z: float = 1.96) -> Column:
    """The lower end of the 95 % interval for a share, so that few examples prove little."""
    share = known / total
    return (share + z * z / (2 * total) - z * F.sqrt((share * (1 - share) + z * z / (4 * total)) / total)) / (1 + z * z / total)


def trusted_patterns(found: DataFrame, least: float) -> DataFrame:
    """The patterns, with a `kind`, of which at least a share `least` of the values is surely known to be of that kind.

    `found` has a row per `pattern` and `value`, which may repeat, with its `kind` if it is a seed, else the `options` it could
    be. A value counts once in a pattern, so copies of a text prove nothing. What a trusted pattern holds of its kind is known
    in the next round.
    """
    edges = stored(found.groupBy("pattern", "value").agg(F.min("kind").alias("seed"), F.max("options").alias("options")), "patterns")
    totals = edges.groupBy("pattern").agg(F.count("*").alias("total"))
    seeds = edges.filter("seed is not null").select("value", F.col("seed").alias("kind")).distinct()
    known, before = seeds, 0
    while True:
        held = edges.select("pattern", "value").join(spread_again(known, "value"), "value")
        scored = held.groupBy("pattern", "kind").agg(F.count("*").alias("known")).join(totals, "pattern")
        trusted = stored(scored.filter(_sure(F.col("known"), F.col("total")) >= least).select("pattern", "kind"), "trusted-patterns")
        now = trusted.count()
        if now <= before:
            return trusted
        before = now
        learned = edges.filter("seed is null").join(trusted, "pattern").filter(F.array_contains("options", F.col("kind")))
        known = seeds.unionByName(learned.select("value", "kind")).distinct()


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", least: float = 0.5) -> DataFrame:
    """Add `spans`, the personal data in each text, and leave `text` out.

    A span has its `kind` ("email", "ip", "card" or "phone"), `start` and `end` (characters from 0, the end excluded) and
    `learned`: false for well-formed identifiers, true for those that only a pattern gave away. They are sorted by kind in this
    order, then by start. A pattern is trusted if surely `least` of its different values are known ones of a kind. NULL,
    empty and blank texts have no spans; rows that repeat others get equal ones. The time for one text grows with its length,
    and beyond some thousand identifiers in it with the square of their number. Other columns stay; one named `spans` is replaced.
    """
    carried = [c for c in docs.columns if c not in ("text", "spans")]
    texts = docs.select(row_key(id_column).alias("key"), F.struct(*carried).alias("carried"), in_text().alias("text"))
    scanned = stored(_scan(texts), "identifiers")
    met = scanned.select("key", F.explode(F.concat("seeds", "loose")).alias("s")).select(
        "key", "s.kind", "s.start", "s.end", F.xxhash64("s.value").alias("value"), "s.options", F.explode("s.patterns").alias("pattern"))
    trusted = trusted_patterns(met.select("pattern", "value", "kind", "options"), least).withColumnRenamed("kind", "trusted")
    learned = (met.filter("kind is null").join(trusted, "pattern").filter(F.array_contains("options", F.col("trusted")))
               .groupBy("key", "start", "end").agg(F.min("trusted").alias("kind"))
               .groupBy("key").agg(F.collect_list(F.struct("kind", "start", "end", F.lit(True).alias("learned"))).alias("learned")))
    seeds = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(False).alias("learned")))
    apart = F.filter("learned", lambda x: ~F.exists("seeds", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))
    spans = F.sort_array(F.concat(seeds, F.coalesce(apart, F.array().cast("array<struct<kind:int,start:int,end:int,learned:boolean>>"))))
    named = F.transform(spans, lambda s: F.struct(F.get(F.array(*map(F.lit, KINDS)), s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["learned"].alias("learned")))
    return scanned.join(learned, "key", "left").select("carried.*", named.alias("spans"))
