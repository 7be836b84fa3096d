"""Finding personal data by patterns, and by contexts learnt from what the patterns find.

Plain patterns find addresses, numbers and cards wherever they stand; these are the seeds. The two
words before a seed form a lexical pattern; the text start or another identifier can stand for the
first of them. Secrets such as access tokens are a kind of their own: their seeds are values assigned to
a name that says so. Patterns and the identifiers they precede form a graph
that is scored in rounds: a pattern is trusted as far as its identifiers are, and an identifier as
far as its patterns are. Patterns of high trust then mark identifiers that no plain pattern knows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import stored, text_or_empty

# Possessive quantifiers and look-behinds keep every pattern linear in the length of the text.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Secrets are long values with letters and digits; the name they are assigned to tells the seeds.
_SECRET_NAME = r"(?:token|secret|passwo?r?d|apikey|[_ -]key)[\"']?\s{0,2}[:=]"
_SECRET_VALUE = r"(?=[^0-9\s]{0,99}[0-9])(?=[^A-Za-z\s]{0,99}[A-Za-z])[A-Za-z0-9_./+-]{16,}+"
SECRET = rf"(?i)(?<=[:=\s\"'])(?<={_SECRET_NAME}\s{{0,2}}[\"']?){_SECRET_VALUE}"
# Quick tests that a text must pass to hold any match.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "secret": f"(?i){_SECRET_NAME}", "token": "[0-9@]"}
KINDS = list(PATTERNS)
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_IP = r"^(0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(\.|$)){4}"
CONTEXT = 60  # characters before a token in which its two words are looked for
START, IDENTIFIER = "@start", "@identifier"  # in contexts; no word between tokens holds an @
ROUNDS = 3
LEAST_SUPPORT = 5
LEAST_TRUST = 0.8


def _cut(text: Column, pattern: str) -> Column:
    """What lies between the matches and the matches, in turn: array of (before, match)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda gap: F.struct(F.length(gap).alias("size"), F.right(gap, F.lit(CONTEXT)).alias("tail")),
    )
    return F.when(F.size(found) > 0, F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match")))


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (
        F.when(kind == "ip", F.regexp_like(match, F.lit(_IP)))
        .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _places(facts: DataFrame) -> DataFrame:
    """Every match with its place in the text: row, kind, start, end, match, tail."""
    each = None
    for kind in [*KINDS, "secret", "token"]:
        part = facts.filter(F.col(kind).isNotNull()).select(
            "row", F.lit(kind).alias("kind"), F.posexplode(kind).alias("number", "item")
        )
        each = part if each is None else each.union(part)
    order = Window.partitionBy("row", "kind").orderBy("number")
    size = F.length("item.match")
    end = F.sum(F.col("item.gap.size") + size).over(order)
    marker = F.when(F.col("number") == 0, F.lit(START)).otherwise(F.lit(IDENTIFIER))
    whole_gap = (F.col("kind") == "token") & (F.col("item.gap.size") <= CONTEXT)
    tail = F.when(whole_gap, F.concat_ws(" ", marker, "item.gap.tail")).otherwise(F.col("item.gap.tail"))
    return each.select(
        "row", "kind", (end - size).alias("start"), end.alias("end"), "item.match", tail.alias("tail")
    ).filter(_valid(F.col("kind"), F.col("match")))


def _tokens_with_seeds(places: DataFrame) -> DataFrame:
    """Tokens outside the seeds; where a seed begins in one, its kind and its whole match."""
    is_token = F.col("kind") == "token"
    seed = F.when(~is_token, F.struct("start", "kind", "match"))
    forward = Window.partitionBy("row").orderBy("start", F.when(is_token, 1).otherwise(0), "end")
    backward = Window.partitionBy("row").orderBy(F.col("start").desc(), F.when(is_token, 1).otherwise(0), "end")
    covered = F.max(F.when(~is_token & (F.col("start") < F.col("end")), F.col("end"))).over(
        forward.rowsBetween(Window.unboundedPreceding, -1)
    )
    following = F.last(seed, ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, 0))
    begins = F.when(following["start"] < F.col("end"), following)
    words = F.trim(F.regexp_replace(F.regexp_extract(F.lower("tail"), r"(\S+\s+)?\S+\s*$", 0), r"\s+", " "))
    # In a list of identifiers, the word before the list is the context of all but the first.
    word = F.substring_index(words, " ", -1)
    label = F.when(is_token & ~F.contains(word, F.lit("@")), word)
    nearest = F.last(label, ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, 0))
    listed = F.concat_ws(" ", nearest, F.when(nearest.isNotNull(), F.lit(IDENTIFIER)))
    context = F.when(label.isNotNull(), words).otherwise(listed)
    return (
        places.withColumn("covered", covered)
        .withColumn("begins", begins)
        .withColumn("context", context)
        .filter(is_token & ((F.col("begins.start") == F.col("start")) | F.col("covered").isNull() | (F.col("covered") <= F.col("start"))))
        .select("row", "start", "end", F.coalesce("begins.match", "match").alias("match"), "context", F.col("begins.kind").alias("seed"))
        .filter("context != ''")
    )


def _trusted_contexts(tokens: DataFrame) -> DataFrame:
    """Contexts that reliably precede one kind of identifier: (context, kind, trust)."""
    links = stored(
        tokens.groupBy("context", F.lower("match").alias("identifier")).agg(F.max("seed").alias("seed")),
        "context-links",
    )
    sizes = links.groupBy("context").agg(F.count("*").alias("identifiers"))
    seeds = links.filter("seed IS NOT NULL").select("identifier", F.col("seed").alias("kind")).distinct()
    known = seeds.withColumn("trust", F.lit(1.0))
    contexts = None
    for _ in range(ROUNDS):
        contexts = stored(
            links.join(known, "identifier")
            .groupBy("context", "kind")
            .agg(F.sum("trust").alias("mass"), F.count("*").alias("support"))
            .join(sizes, "context")
            .select("context", "kind", "support", (F.col("mass") / F.col("identifiers")).alias("trust")),
            "context-trust",
        )
        learnt = (
            links.filter("seed IS NULL")
            .join(contexts.filter(F.col("support") >= LEAST_SUPPORT), "context")
            .groupBy("identifier", "kind")
            .agg(F.avg("trust").alias("trust"))
            .join(seeds.select("identifier"), "identifier", "left_anti")
        )
        known = seeds.withColumn("trust", F.lit(1.0)).union(learnt)
    return contexts.filter((F.col("support") >= LEAST_SUPPORT) & (F.col("trust") >= LEAST_TRUST)).drop("support")


def _discovered(tokens: DataFrame) -> DataFrame:
    """Identifiers that no plain pattern finds, in contexts that are trusted: row, kind, start, end."""
    core = F.regexp_extract("match", r"[\p{L}\p{N}@+](.*[\p{L}\p{N}])?", 0)
    start = F.col("start") + F.instr("match", core) - 1
    is_number = F.regexp_count("match", F.lit("[0-9]")) >= 4
    is_secret = F.regexp_like(core, F.lit(f"^{_SECRET_VALUE}$"))
    is_address = F.regexp_like("match", F.lit(r"[\p{L}\p{N}]@[\p{L}\p{N}]"))
    return (
        tokens.filter(F.col("seed").isNull() & (is_number | is_address | is_secret))
        .join(_trusted_contexts(tokens), "context")
        .filter(F.when(F.col("kind") == "secret", is_secret).otherwise(is_number | (F.col("kind") == "email")))
        .select("row", "kind", start.alias("start"), (start + F.length(core)).alias("end"))
    )


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``seeds``, ``learnt`` and ``secrets``, arrays of (kind, start, end).

    Places count characters from 0, ends are exclusive. Kinds are ordered as in PATTERNS, then by
    start. ``seeds`` are the matches of the plain patterns, leftmost first and without overlap per
    kind; ``learnt`` the identifiers found by context; ``secrets`` those of either origin. Null and empty texts have none; repeated
    rows each have their own.
    """
    text = text_or_empty(text_column)
    columns = [
        F.when(F.regexp_like(text, F.lit(NEEDS[kind])), _cut(text, pattern)).alias(kind)
        for kind, pattern in [*PATTERNS.items(), ("secret", SECRET), ("token", TOKEN)]
    ]
    facts = stored(docs.select(F.col(f"`{id_column}`").alias("id"), *columns), "personal-data").withColumn(
        "row", F.monotonically_increasing_id()
    )
    places = stored(_places(facts), "personal-data-places")
    tokens = stored(_tokens_with_seeds(places), "identifier-tokens")
    spans = (
        places.filter("kind != 'token'")
        .select("row", "kind", "start", "end", F.lit(True).alias("seed"))
        .union(_discovered(tokens).withColumn("seed", F.lit(False)))
    )
    order = F.array_position(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "end", "kind")

    def gathered(which: Column) -> Column:
        items = F.sort_array(F.collect_list(F.when(which, span)))
        return F.transform(items, lambda item: F.struct(item["kind"].alias("kind"), item["start"].alias("start"), item["end"].alias("end")))

    secret = F.col("kind") == "secret"
    found = spans.groupBy("row").agg(
        gathered(F.col("seed") & ~secret).alias("seeds"),
        gathered(~F.col("seed") & ~secret).alias("learnt"),
        gathered(secret).alias("secrets"),
    )
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return facts.select("row", "id").join(found, "row", "left").select(
        "id", *[F.coalesce(name, none).alias(name) for name in ("seeds", "learnt", "secrets")]
    )
