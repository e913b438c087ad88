"""Find credentials in texts, with Spark's own functions only.

Strong patterns are reported wherever they occur. Multipart credentials need
context: an identifier says who, a secret proves it and an endpoint says where,
and each alone is often harmless. A bare random-looking string is therefore
reported only if an identifier or an endpoint lies within the same scope of
text. All parts of a text are merged in order of position, and one pass in each
direction joins every weak candidate with the nearest other part, so a text
with many parts never forms all pairs of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE_CHARS = 300

# Reported by themselves, in the order in which kinds are listed. The last
# number is the shortest accepted length of the group before it.
STRONG = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
]
# Parts of multipart credentials. An access identifier counts as an identifier.
SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}+={0,2}(?![A-Za-z0-9+/_=-])"
IDENTIFIER = r"""(?i:client_?id|account_?(?:id|name)|user_?name|access_?key_?id|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+"""
ENDPOINT = r"""(?i:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|s3)://[^\s"'<>]{4,}+|(?i:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"""
ORDER = {"assign": 0, "access": 1, "hex": 2, "linked_id": 3, "linked_secret": 4}
SECRETS = ["linked_secret", "assign", "hex"]
SPAN = "array<struct<start:bigint,kind_no:int,end:bigint,kind:string>>"


def _matches(text: Column, kind: str, pattern: str, group: int = 0, shortest: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches, without those whose group is too short.

    The text is cut behind each match; the lengths of the cuts add up to the positions.
    """
    cuts = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))

    def step(acc: Column, cut: Column) -> Column:
        end = acc["at"] + F.length(cut)
        match = F.regexp_extract(cut, rf"(?:{pattern})\z", 0)
        span = F.struct((end - F.length(match)).alias("start"), F.lit(ORDER.get(kind, 9)).alias("kind_no"),
                        end.alias("end"), F.lit(kind).alias("kind"))
        long_enough = F.length(F.regexp_extract(cut, rf"(?:{pattern})\z", group)) >= shortest
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(cuts, start, step, lambda acc: acc["spans"])


def _apart(parts: Column) -> Column:
    """The parts, in order, without random strings that are the value of an identifier, and identifiers inside a given secret."""
    start = F.struct(*(F.lit(0).cast("bigint").alias(k) for k in ("identified", "given")), F.array().cast(SPAN).alias("kept"))

    def step(acc: Column, part: Column) -> Column:
        last = lambda k, kinds: F.when(part["kind"].isin(kinds), part["end"]).otherwise(acc[k]).alias(k)
        value = (part["kind"].isin("linked_secret", "hex") & (part["start"] < acc["identified"])
                 | (part["kind"] == "linked_id") & (part["end"] <= acc["given"]))
        return F.struct(last("identified", ["linked_id", "access"]), last("given", ["assign"]),
                        F.when(value, acc["kept"]).otherwise(F.concat(acc["kept"], F.array(part))).alias("kept"))

    return F.aggregate(parts, start, step, lambda acc: acc["kept"])


def _near(parts: Column, forward: bool, scope: int) -> Column:
    """The weak parts that lie within ``scope`` characters behind (or before) a part of another kind."""
    far = F.lit(-(1 << 40) if forward else 1 << 40).cast("bigint")
    start = F.struct(*(far.alias(k) for k in ("secret", "identifier", "endpoint")), F.array().cast(SPAN).alias("found"))

    def step(acc: Column, part: Column) -> Column:
        here, edge = (part["start"], part["end"]) if forward else (part["end"], part["start"])
        close = lambda k: F.abs(here - acc[k]) <= scope
        linked = (((part["kind"] == "linked_secret") & (close("identifier") | close("endpoint")))
                  | ((part["kind"] == "linked_id") & close("secret")))
        seen = lambda k, kinds: F.when(part["kind"].isin(kinds), edge).otherwise(acc[k]).alias(k)
        return F.struct(seen("secret", SECRETS), seen("identifier", ["linked_id", "access"]),
                        seen("endpoint", ["endpoint"]),
                        F.when(linked, F.concat(acc["found"], F.array(part))).otherwise(acc["found"]).alias("found"))

    return F.aggregate(parts if forward else F.reverse(parts), start, step, lambda acc: acc["found"])


def with_credentials(docs: DataFrame, name: str = "credentials", text_column: str = "text",
                     scope: int = SCOPE_CHARS) -> DataFrame:
    """Add a column ``name`` of spans (start, kind_no, end, kind), in order of start and then of kind.

    Positions are code points, ends exclusive. Kinds: ``assign`` (a value given
    to a password, token or key), ``access`` (an access key identifier), ``hex``
    (a long hexadecimal string), and ``linked_secret`` and ``linked_id``: weak
    candidates with a complementary part within ``scope`` characters. A weak
    candidate inside a strong match is not reported again. A null or empty text
    has no spans. An existing column ``name`` is replaced.
    """
    work = f"_{name}_"
    text = F.coalesce(F.col(text_column), F.lit(""))
    strong = docs.withColumn(f"{work}strong", F.array_sort(F.concat(*(_matches(text, *rule) for rule in STRONG))))
    # Most texts hold no secret; the other parts matter only beside one.
    weak = strong.withColumn(f"{work}secret", F.when(text.rlike("[A-Za-z0-9+/_-]{32}"),
                                                     _matches(text, "linked_secret", SECRET)))
    outside = F.filter(F.col(f"{work}secret"), lambda s: ~F.exists(
        F.col(f"{work}strong"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    weak = weak.withColumn(f"{work}secret", outside)
    given = F.exists(f"{work}strong", lambda s: s["kind"].isin(SECRETS))
    parts = F.when(given | (F.size(f"{work}secret") > 0), _apart(F.array_sort(F.concat(
        F.coalesce(F.col(f"{work}secret"), F.array().cast(SPAN)), F.col(f"{work}strong"),
        _matches(text, "linked_id", IDENTIFIER), _matches(text, "endpoint", ENDPOINT)))))
    linked = weak.withColumn(f"{work}parts", parts)
    near = F.array_union(_near(F.col(f"{work}parts"), True, scope), _near(F.col(f"{work}parts"), False, scope))
    spans = F.when(F.col(f"{work}parts").isNull(), F.col(f"{work}strong")).otherwise(
        F.array_sort(F.concat(F.col(f"{work}strong"), near)))
    return linked.withColumn(name, spans).drop(*(f"{work}{c}" for c in ("strong", "secret", "parts")))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(acc: Column, span: Column) -> Column:
        gap = F.substring(text, (acc["at"] + 1).cast("int"), (span["start"] - acc["at"]).cast("int"))
        kept = F.when(span["start"] >= acc["at"], F.concat(acc["kept"], F.array(gap, F.lit(mark)))).otherwise(acc["kept"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), kept.alias("kept"))

    rest = lambda acc: F.concat(F.array_join(acc["kept"], ""), F.substring(text, (acc["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
