"""Personal data by bootstrapped contextual extraction.

Identifiers with a strict form (e-mail and IP addresses, card and phone numbers) are
found by pattern.  They then serve as seeds: the words around them become contextual
patterns ("call me at _ or"), and every other identifier-like token is a candidate.
Contexts and tokens form a bipartite graph that Spark scores in rounds.  A context is
trusted for a kind as far as its tokens are known to be of that kind more often than
identifier-like tokens are in general; a candidate is trusted as far as its contexts are.
Candidates with a high score are reported with the kind of their contexts: numbers
with a digit missing, addresses in an unusual notation, and so on.

Everything is expressed in DataFrame functions, and the texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, staged

# A possessive quantifier never gives back what it took, which keeps long runs linear.
# \G lets a match begin right where the last one ended.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
RUN = 256
SPAN = "array<struct<start:int,kind:int,end:int,value:string,left:string,right:string>>"


def _passes_luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _starts(matches: str, gaps: str) -> Column:
    """Where each match begins, in code points: the lengths of all matches and gaps before
    it.  Starts are gathered in runs of ``RUN``, since adding to a long array copies it."""
    some = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def add(found: Column, i: Column) -> Column:
        start = found["at"] + F.length(F.get(F.col(gaps), i))
        return F.struct((start + F.length(F.get(F.col(matches), i))).alias("at"), F.concat(found["starts"], F.array(start)).alias("starts"))

    def add_run(found: Column, first: Column) -> Column:
        numbers = F.sequence(first, F.least(first + RUN, F.size(matches)) - 1)
        run = F.aggregate(numbers, F.struct(found["at"].alias("at"), some["starts"].alias("starts")), add)
        both = F.transform(F.array(run), lambda r: F.struct(r["at"].alias("at"), F.concat(found["starts"], r["starts"]).alias("starts")))
        return F.get(both, F.lit(0))

    return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1, F.lit(RUN)), some, add_run, lambda found: found["starts"])


def _spans(kind: int, matches: str, gaps: str) -> Column:
    """Matches with their places, and up to two words on either side."""
    parts = F.arrays_zip(
        _starts(matches, gaps).alias("start"), F.col(matches).alias("value"),
        F.slice(gaps, 1, F.size(matches)).alias("before"), F.slice(gaps, 2, F.size(matches)).alias("after"),
    )
    spans = F.transform(parts, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value"),
        F.right(m["before"], F.lit(60)).alias("left"), F.left(m["after"], F.lit(60)).alias("right"),
    ))
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPAN))


def _mentions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``base``, the valid identifiers in order, and ``tokens``, all that look like
    identifiers."""
    texts = read_documents(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    patterns = KINDS | {"token": TOKEN}
    none = F.array().cast("array<string>")
    for kind, pattern in patterns.items():
        may_match = F.contains("text", F.lit("@")) if kind == "email" else F.contains("text", F.lit("+")) if kind == "phone" else F.lit(True)
        texts = texts.withColumn(f"{kind}_match", F.when(may_match, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
    for kind, pattern in patterns.items():
        texts = texts.withColumn(f"{kind}_gap", F.when(F.size(f"{kind}_match") > 0, F.split("text", pattern, -1)).otherwise(none))
    valid = lambda kind: lambda span: _is_valid(kind, span["value"])
    found = [F.filter(_spans(k, f"{kind}_match", f"{kind}_gap"), valid(kind)) for k, kind in enumerate(KINDS)]
    return texts.select("row", "doc_id", F.array_sort(F.concat(*found)).alias("base"), _spans(-1, "token_match", "token_gap").alias("tokens"))


def _apart(tokens: DataFrame, base: DataFrame) -> DataFrame:
    """The tokens that overlap no identifier of their text.  In the order of their starts,
    neither the furthest end before a token nor the next start after it reaches into it."""
    order, identifier = ["start", "kind"], F.col("kind") >= 0
    earlier = lambda places: Window.partitionBy("row").orderBy(*places).rowsBetween(Window.unboundedPreceding, -1)
    end_before = F.max(F.when(identifier, F.col("end"))).over(earlier(order))
    start_after = F.min(F.when(identifier, F.col("start"))).over(earlier(map(F.desc, order)))  # a frame that looks ahead takes square time
    marked = tokens.unionByName(base).select("*", end_before.alias("before"), start_after.alias("after"))
    clear = (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce(F.col("after") >= F.col("end"), F.lit(True)))
    return marked.where(~identifier & clear).drop("before", "after")


def _contexts(mentions: DataFrame) -> DataFrame:
    """A row per mention and context: the word on each side, or the two words before."""
    word_before = F.regexp_extract(F.lower("left"), r"(\S+)\s*$", 1)
    two_before = F.regexp_extract(F.lower("left"), r"(\S+\s+\S+)\s*$", 1)
    word_after = F.regexp_extract(F.lower("right"), r"^\s*(\S+)", 1)
    around = F.when((word_before != "") & (word_after != ""), F.concat(word_before, F.lit(" _ "), word_after))
    ahead = F.when(two_before != "", F.concat(F.regexp_replace(two_before, r"\s+", " "), F.lit(" _")))
    return mentions.select("*", F.explode(F.array_compact(F.array(around, ahead))).alias("context"))


def discover(
    base: DataFrame, others: DataFrame, rounds: int = 3, min_seeds: int = 4, threshold: float = 0.75
) -> DataFrame:
    """``value``, ``kind`` and ``score`` of tokens that their contexts show to be personal
    data.  ``base`` and ``others`` are mentions with ``value``, ``kind``, ``left`` and
    ``right``.  A context counts once ``min_seeds`` different identifiers appeared in it."""
    graph = staged(
        _contexts(base.unionByName(others)).groupBy("context", "value").agg(F.max("kind").alias("kind")), "context-graph"
    )
    seeds = graph.where("kind >= 0").select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    n_values = graph.select("value").distinct().count()
    share = seeds.groupBy("kind").agg((F.count(F.lit(1)) / max(n_values, 1)).alias("share"))  # at most one row a kind
    sizes = graph.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
    known, accepted = seeds, None
    for _ in range(rounds):
        trust = (
            graph.select("context", "value").join(known, "value").groupBy("context", "kind")
            .agg(F.sum("score").alias("s"), F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= min_seeds)
            .join(sizes, "context").join(F.broadcast(share), "kind")
            .select("context", "kind", ((F.col("s") / (F.col("n") + 1) - F.col("share")) / (1.0001 - F.col("share"))).alias("trust"))
            .where("trust > 0")
        )
        scores = graph.where("kind < 0").select("context", "value").join(trust, "context").groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("score")
        )
        best = scores.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("b")).select("value", "b.kind", "b.score")
        accepted = staged(best.where(F.col("score") >= threshold).join(seeds, "value", "left_anti"), "discovered")
        known = seeds.unionByName(accepted)
    return accepted


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``base`` and ``spans``, arrays of ``start``,
    ``kind`` (a name), ``end`` (code points, end exclusive) and ``value``, by start and
    then in the order of ``KINDS``.  ``spans`` holds ``base`` and what contexts revealed.

    Null and empty texts have no spans.  Repeated rows are reported one by one."""
    mentions = staged(_mentions(docs, id_col, text_col), "mentions")
    columns = ["row", "start", "kind", "end", "value", "left", "right"]
    base = mentions.select("row", F.inline("base")).select(columns)
    # An identifier has at least four digits or an @; surrounding punctuation is not part of it.
    marks = "\"'`()[]{}<>.,;:!?*#$%&="
    bare = F.ltrim(F.col("value"), F.lit(marks))
    tokens = mentions.select("row", F.inline("tokens")).select(columns)
    others = _apart(tokens, base).withColumn("start", F.col("start") + F.length("value") - F.length(bare)).withColumn(
        "value", F.rtrim(bare, F.lit(marks))
    ).withColumn("end", F.col("start") + F.length("value")).where(
        (F.length("value") <= 100) & (F.contains("value", F.lit("@")) | (F.length(F.regexp_replace("value", "[^0-9]", "")) >= 4))
    ).select(columns)
    revealed = others.drop("kind").join(discover(base, others), "value").groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end", "value")).alias("revealed")
    )
    plain = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    names = F.array(*map(F.lit, KINDS))
    named = lambda spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    joined = mentions.select("row", "doc_id", plain.alias("b")).join(revealed, "row", "left").withColumn(
        "s", F.when(F.col("revealed").isNull(), F.col("b")).otherwise(F.array_sort(F.concat("b", F.coalesce("revealed", F.array()))))
    )
    return joined.select("doc_id", named("b").alias("base"), named("s").alias("spans"))
