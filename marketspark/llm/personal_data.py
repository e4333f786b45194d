"""Personal data in whole texts: fixed patterns, extended by contexts learned from their matches.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. They also serve as seeds: the
word before an entity and the entity's shape form a lexical pattern, such as `account:` before `9-9`. A label,
which ends in `=` or `:`, names what follows, so it is also a pattern for every shape. Patterns
and the identifiers that occur in them form a graph. Scores pass over it in rounds, from known identifiers to
their patterns and from trusted patterns to the other identifiers in them; what ends above the threshold is
reported as kind `context`. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import broadcast_if_small
from marketspark.session import materialize

# Possessive repeats and look-behinds only spare the engine hopeless starts. The patterns match the spans of
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+     ip [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card [0-9]([\x20-]?[0-9])+ with 13 to 19 digits            phone \+[0-9][\x20().0-9-]+[0-9]
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What may be an identifier: any word after a label's sign, with the blanks, quotes and brackets between them, and
# elsewhere a word with a digit or @. Other words never have the shape of a seed. Groups of digits may have blanks between.
LETTER = r"\p{L}\p{M}\p{N}_"
OPENING = r"[=:][\x20\x09-\x0D\x22'<(\[]*+"
NUMBER = (rf"(?:\+?\(?|[A-Z]{{2}}(?=[0-9]{{2}}\x20[0-9]{{4}}\x20))[0-9]++(?:\)?[\x20.-][0-9]++(?![{LETTER}]))*+"
          rf"(?![.@+/%-]*+[{LETTER}])")
WORD = rf"(?:{NUMBER}|[{LETTER}]++(?:[.@+/%-]++[{LETTER}]++)*+)"
TOKEN = rf"{OPENING}{WORD}|(?<![{LETTER}])(?=\+?\(?[\p{{L}}\p{{M}}_.+/%-]*+[0-9@]){WORD}"
# What stands before it: the last word, and the signs after it.
BEFORE = rf"((?<![{LETTER}-])[{LETTER}-]*[{LETTER}][^{LETTER}]*)$"
ROUNDS = 3
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.9
# Offsets are summed up in groups of this many matches, so a text full of numbers takes linear time.
GROUP = 256
MATCHES = "array<struct<start:int,end:int,found:string,before:string>>"
# Characters before a match that are searched for its context.
REACH = 60


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits(found)).between(13, 19) & F.coalesce(F.call_function("luhn_check", digits(found)), F.lit(False))
    if kind == "phone":
        return F.length(digits(found)).between(9, 15)
    return F.lit(True)


def ends(sizes: Column) -> Column:
    """Running sums of an array of ints."""
    plus = lambda total, n: total + n
    part = lambda k, n: F.aggregate(F.slice(sizes, k * GROUP + 1, n), F.lit(0), plus)
    groups = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / GROUP).cast("int"))
    before = F.aggregate(groups, F.array(F.lit(0)), lambda done, k: F.concat(
        done, F.array(F.element_at(done, -1) + part(k, F.lit(GROUP)))))
    place = lambda k: F.floor(k / GROUP).cast("int")
    return F.when(F.size(sizes) > 0, F.zip_with(
        F.transform(sizes, lambda n, k: part(place(k), k % GROUP + 1)),
        F.flatten(F.transform(before, lambda total: F.array_repeat(total, GROUP))),
        lambda inner, outer: inner + outer))


def with_spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """docs (text, ...) with an array of (start, end, found, between) for each pattern, in code points.

    The columns are worked out one step at a time, so that no match is searched twice.
    """
    names = list(patterns)
    docs = docs.select("*", *[F.regexp_extract_all("text", F.lit(f"({p})")).alias(f"{k}_found") for k, p in patterns.items()])
    docs = docs.select("*", *[F.when(F.size(f"{k}_found") > 0, F.split("text", p, -1)).alias(f"{k}_between")
                              for k, p in patterns.items()]).drop("text")
    docs = docs.select("*", *[F.zip_with(f"{k}_found", F.slice(f"{k}_between", F.lit(1), F.size(f"{k}_found")),
                                         lambda x, gap: F.length(x) + F.length(gap)).alias(f"{k}_sizes") for k in names])
    docs = docs.select("*", *[ends(F.col(f"{k}_sizes")).alias(f"{k}_ends") for k in names])
    whole = lambda k: F.transform(F.col(f"{k}_ends"), lambda end, n: F.struct(
        (end - F.length(F.get(f"{k}_found", n))).alias("start"), end.alias("end"), F.get(f"{k}_found", n).alias("found"),
        F.right(F.concat(F.when(n > 0, F.right(F.get(f"{k}_found", n - 1), F.lit(REACH))).otherwise(""),
                         F.right(F.get(f"{k}_between", n), F.lit(REACH))), F.lit(REACH)).alias("before")))
    rest = [c for c in docs.columns if not any(c in (f"{k}_found", f"{k}_between", f"{k}_sizes", f"{k}_ends") for k in names)]
    return docs.select(*rest, *[F.when(F.size(f"{k}_found") > 0, F.slice(whole(k), F.lit(1), F.size(f"{k}_found"))).alias(k)
                                for k in names])


def shape(identifier: Column) -> Column:
    """The identifier with `a` for each run of letters and digits, and `9` for each run of digits alone."""
    words = F.regexp_replace(identifier, rf"[0-9]*+[{LETTER}&&[^0-9]][{LETTER}]*+", "a")
    return F.regexp_replace(words, "[0-9]++", "9")


def patterns(context: Column, identifier: Column) -> Column:
    """The lexical patterns of an identifier: its context with its shape, and a label also alone."""
    exact = F.concat_ws(" ", context, shape(identifier))
    return F.when(context.rlike("[=:]"), F.array(exact, context)).otherwise(F.array(exact))


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """(pattern) whose identifiers are personal, from edges (pattern, identifier, seed) of all texts."""
    edges = materialize(edges.groupBy("pattern", "identifier").agg(F.max("seed").cast("double").alias("seed")))
    scores = edges.groupBy("identifier").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        trust = edges.join(scores, "identifier").groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 0.5)).alias("trust"), F.sum("seed").alias("seeds"))
        trust = materialize(trust.where((F.col("seeds") >= MIN_SEEDS) & (F.col("trust") >= MIN_CONFIDENCE)))
        scores = edges.join(broadcast_if_small(trust), "pattern", "left").groupBy("identifier").agg(
            F.greatest(F.max("seed"), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score"))
    return trust.select("pattern")


def checked(kind: str) -> Column:
    """The matches in the column of a kind that pass its check, with their kind."""
    good = F.filter(F.coalesce(kind, F.array().cast(MATCHES)), lambda x: passes(kind, x.found))
    return F.transform(good, lambda x: F.struct(F.lit(kind).alias("kind"), x.start.alias("start"), x.end.alias("end"),
                                                x.found.alias("found"), x.before.alias("before")))


def in_context(start: Column, end: Column, identifier: Column, before: Column) -> Column:
    """(start, end, identifier, context); the context has no blanks and quotes, so `"id" : "` and `id:` are one."""
    context = F.regexp_replace(F.regexp_extract(before, BEFORE, 1), r"[\s\p{Z}\x22']+", "")
    return F.struct(start.alias("start"), end.alias("end"), identifier.alias("identifier"), F.lower(context).alias("context"))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of docs (doc_id, text): an array `base` and an array `context` of found spans.

    `base` has (kind, start, end) of pattern matches that pass their check (IP parts up to 255, Luhn sums, 9 to 15
    digits of a phone number), ordered by kind and start. `context` has the spans of further identifiers in
    trusted contexts. A null or empty text has none; other columns are ignored; repeated rows count alike.
    """
    found = with_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), KINDS | {"token": TOKEN})
    found = found.select(F.expr("uuid()").alias("row"), "doc_id", F.concat(*map(checked, KINDS)).alias("seeds"), F.transform(
        "token", lambda x: F.struct(x.end.alias("end"), F.regexp_replace(x.found, f"^{OPENING}", "").alias("identifier"),
                                    x.found.alias("found"), x.before.alias("before"))).alias("token"))
    base = F.transform("seeds", lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end")))
    free = F.filter("token", lambda x: ~F.exists("seeds", lambda b: (b.start < x.end) & (b.end > x.end - F.length(x.identifier))))
    opening = lambda x: F.left(x.found, F.length(x.found) - F.length(x.identifier))
    found = materialize(found.select(
        "row", "doc_id", base.alias("base"),
        F.transform("seeds", lambda x: in_context(x.start, x.end, x.found, x.before)).alias("seeds"),
        F.transform(free, lambda x: in_context(x.end - F.length(x.identifier), x.end, x.identifier,
                                               F.concat(x.before, opening(x)))).alias("others")))
    spans = lambda column: (found.select("row", F.explode(column).alias("t")).select("row", "t.*").where("context != ''")
                            .withColumn("pattern", F.explode(patterns(F.col("context"), F.col("identifier")))))
    edges = lambda column, seed: spans(column).select("pattern", "identifier", F.lit(seed).alias("seed"))
    trusted = trusted_patterns(edges("seeds", 1).unionByName(edges("others", 0)))
    more = (spans("others").join(broadcast_if_small(trusted), "pattern").groupBy("row")
            .agg(F.sort_array(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("context")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.select("row", "doc_id", "base").join(more, "row", "left").select(
        "doc_id", "base", F.coalesce("context", none).alias("context"))


def span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
