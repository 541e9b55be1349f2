"""Secrets in documents: single ones, and credentials whose parts lie near each other.

Assigned passwords and tokens, cloud access identifiers, long hexadecimal keys and the login part of a URL
are reported wherever they stand. A bare key, a login or an endpoint is weak evidence: it is
reported only where parts that complete it, weak ones included, lie within the same scope, a stretch of text.
Parts are joined by intervals within each document, in one sweep in order of
position, so many parts in one text never make pairs. Only the parts are shuffled, not the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters between two parts of one credential at most.
SCOPE = 400
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Kind:
    """What ``pattern`` finds is a secret, an identifier or an endpoint.

    ``value_of`` is the group of the pattern whose length must be ``least`` characters or more.
    A weak kind is reported only beside parts of all ``needs``, whether they are weak or not.
    """

    name: str
    part: str
    pattern: str
    value_of: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()


KINDS = (
    Kind(
        "assign",
        "secret",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_of=2,
        least=6,
    ),
    Kind("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", "secret", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Kind("userinfo", "secret", r"""(?<=://)[^\s/:@"'<>]*:[^\s/@"'<>]+(?=@)"""),
    Kind("key", "secret", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", needs=("identifier",)),
    Kind("login", "identifier", r"""(?i:\b(user|username|login|client_?id))["']?\x20*[:=]\x20*["']?[\w.@-]+""", needs=("secret",)),
    Kind("endpoint", "endpoint", r"""\b(?:https?|jdbc:\w+|postgres|mysql|redis|s3)://[^\s"'<>]+""", needs=("identifier", "secret")),
)
#: Kinds that need no other part.
STRONG = tuple(kind.name for kind in KINDS if not kind.needs)


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """For each match its kind, its number, the characters since the last match and its own."""
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.split(text, kind.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.value_of)).alias("value"),
    )
    parts = F.transform(
        F.filter(found, lambda m: m["match"].isNotNull()),
        lambda m, i: F.struct(
            F.lit(number).alias("kind"),
            i.alias("i"),
            F.length(m["gap"]).cast("long").alias("gap"),
            F.length(m["match"]).cast("long").alias("size"),
            (F.length(m["value"]) >= kind.least).alias("valid"),
        ),
    )
    return F.when(text.rlike(kind.pattern), parts)


def can_hold_secrets(text: Column) -> Column:
    """False for texts without anything to report.

    Without a strong part, a weak one is completed only where there are both an identifier and a secret.
    """
    any_of = lambda kinds: text.rlike("|".join(k.pattern for k in kinds))
    weak_pair = [any_of([k for k in KINDS if k.needs and k.part == part]) for part in ("identifier", "secret")]
    return any_of([k for k in KINDS if not k.needs]) | (weak_pair[0] & weak_pair[1])


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None, scope: int = SCOPE) -> DataFrame:
    """One row for each row of ``docs`` with ``spans``, all secrets in its text.

    A span has the ``kind``, and ``start`` and exclusive ``end`` in characters; spans are in order of start,
    then of ``KINDS``. Matches of one kind don't overlap, those of different kinds can. NULL and
    empty texts have an empty array. ``keep`` names the columns of ``docs`` to carry along, all but the
    text by default; they travel with every part found, so wide ones are better joined later.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    carried = [F.col(f"`{c}`").alias(f"__kept_{i}") for i, c in enumerate(keep)]
    source = docs.select(*carried, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    whole = F.col("text")
    empty = F.array().cast("array<struct<kind:int,i:int,gap:bigint,size:bigint,valid:boolean>>")
    strong = F.concat(*(F.coalesce(_matches(whole, n, k), empty) for n, k in enumerate(KINDS) if not k.needs))
    weak = F.concat(*(F.coalesce(_matches(whole, n, k), empty) for n, k in enumerate(KINDS) if k.needs))
    kept = [f"__kept_{i}" for i in range(len(keep))]
    parts = (
        source.select(*kept, "row", F.explode_outer(F.when(can_hold_secrets(whole), F.concat(strong, weak))).alias("p"))
        .select(*kept, "row", "p.*")
        .repartition("row")
    )
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before)).withColumn("start", F.col("end") - F.col("size"))
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)
    there = lambda part: F.col("valid") & F.col("kind").isin([n for n, k in enumerate(KINDS) if k.part == part])
    beside = [F.max(there(part)).over(near).alias(part) for part in ("identifier", "secret")]
    complete = F.lit(False)
    for n, kind in enumerate(KINDS):
        complete |= (F.col("kind") == n) & F.expr(" and ".join(kind.needs) or "true")
    reported = placed.select("*", *beside).withColumn("reported", F.col("valid") & complete)
    names = F.array(*(F.lit(k.name) for k in KINDS))
    span = F.when(F.col("reported"), F.struct("start", F.col("kind").alias("n"), "end"))
    grouped = reported.groupBy("row", *kept).agg(F.array_sort(F.collect_list(span)).alias("found"))
    spans = F.transform(
        "found", lambda s: F.struct(F.element_at(names, s["n"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return grouped.select(*(F.col(k).alias(c) for k, c in zip(kept, keep, strict=True)), spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; logins and endpoints stay.

    What is found depends on the text alone, so it is looked up by the text's hash. Rows, other
    columns and texts without secrets stay as they are; texts that can't hold any aren't shuffled.
    """
    suspect = F.coalesce(can_hold_secrets(F.col(f"`{text}`")), F.lit(False))
    clean, docs = docs.where(~suspect), docs.where(suspect)
    key = F.xxhash64(F.col(f"`{text}`"), F.length(F.col(f"`{text}`")))
    hidden = [k.name for k in KINDS if k.name not in ("login", "endpoint")]
    found = find_secrets(docs.select(key.alias("__key"), F.col(f"`{text}`").alias("__text")), "__text", ["__key"], scope)
    cuts = F.filter("spans", lambda s: s["kind"].isin(hidden))
    found = found.select("__key", cuts.alias("__cuts")).where(F.size("__cuts") > 0).dropDuplicates(["__key"])
    whole = F.col(f"`{text}`")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    cut = F.aggregate(
        "__cuts",
        start,
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= done["at"],
                F.concat(
                    done["parts"],
                    F.array(whole.substr((done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(REDACTED)),
                ),
            )
            .otherwise(done["parts"])
            .alias("parts"),
        ),
        lambda done: F.concat(F.array_join(done["parts"], ""), whole.substr((done["at"] + 1).cast("int"), F.length(whole))),
    )
    joined = docs.withColumn("__key", key).join(found, "__key", "left")
    hidden_texts = joined.withColumn(text, F.when(F.col("__cuts").isNotNull(), cut).otherwise(whole))
    return hidden_texts.select(*(F.col(f"`{c}`") for c in docs.columns)).union(clean)
