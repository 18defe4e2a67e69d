"""Finding and masking credentials in texts, with DataFrame functions only.

Two kinds of evidence count.  Known forms (``password = ...`` assignments, access key ids, long hexadecimal
strings) are found by pattern.  Other long strings are judged by how random they look: a window slides over
each candidate, keeping a count for every character as one enters and one leaves, and the window's Shannon
entropy follows from those counts.  Each character class has its own threshold, and strings that look random but
are harmless (UUIDs, digits only, plain words and names, runs of the alphabet, paths) are on an allow-list.

Positions count code points, end exclusive.  A null or empty text has no spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Span kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "entropy"]

#: Characters in the sliding window; shorter strings are no candidates.
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"

#: Character classes, narrowest first, with the bits per character from which a window looks random.
CLASSES = [("[0-9A-Fa-f]+", 3.0), ("[A-Za-z0-9]+", 3.9), ("[A-Za-z0-9+/_=-]+", 3.9)]

#: Candidates that are never secrets, whatever their entropy: strings without a digit or without a letter.
ALLOWED = ["[^0-9]+", "[^A-Za-z]+"]

#: Harmless parts, which end a candidate as a space would, so that a secret beside them is still judged: UUIDs, and words
#: that spell out a sequence or say that they are an example (the second pattern matches their characters one by one).
UUID = r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}(?![0-9A-Za-z])"
_SAMPLES = "abcdefgh|example|01234567"
SAMPLE_WORD = rf"(?i)(?:(?<![a-z0-9+])(?=[a-z0-9+]*(?:{_SAMPLES}))|\G(?!^))[a-z0-9+]"

#: ASCII codes of the candidates' characters run from "+" to "z".
_FIRST_CODE, _N_CODES = ord("+"), ord("z") - ord("+") + 1

_RANGES = "array<struct<start: int, end: int, found: string>>"


def _ranges(text: Column, pattern: str) -> Column:
    """``(start, end, found)`` of every match; the texts between the matches give the positions."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["found"])
        return F.struct(end.alias("at"), F.concat(state["done"], F.array(
            F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found")))).alias("done"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_RANGES).alias("done"))
    matches = F.filter(parts, lambda p: p["found"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matches, begin, add, lambda s: s["done"])) \
        .otherwise(F.array().cast(_RANGES))


def _bits(count: Column) -> Column:
    """A character's share of the window's entropy sum."""
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _random_part(found: Column) -> Column:
    """``(first, last)``: the starts of a candidate's first and last window that look random, else nulls."""
    threshold = F.coalesce(*[F.when(found.rlike(f"^{chars}$"), F.lit(bits)) for chars, bits in CLASSES])
    most = WINDOW * (F.log2(F.lit(float(WINDOW))) - threshold)
    codes = F.transform(F.split(found, ""), lambda c: F.ascii(c) - _FIRST_CODE)

    def slide(state: Column, enters: Column, leaves: Column, at: Column) -> Column:
        """One character enters and the one a window earlier leaves: only their counts change."""
        counts = F.transform(state["counts"], lambda n, code: n + F.when(code == enters, 1).otherwise(0)
                             - F.when(code == leaves, 1).otherwise(0))
        gained = F.get(state["counts"], enters)
        lost = F.get(state["counts"], leaves)
        change = F.when(enters == leaves, 0.0).otherwise(
            _bits(gained + 1) - _bits(gained) + F.coalesce(_bits(lost - 1) - _bits(lost), F.lit(0.0)))
        total = state["total"] + change
        start = F.when((at >= WINDOW - 1) & (total <= state["most"] + 1e-9), at - WINDOW + 1)
        return F.struct(state["most"].alias("most"), counts.alias("counts"), total.alias("total"),
                        F.coalesce(state["first"], start).alias("first"), F.coalesce(start, state["last"]).alias("last"))

    left = F.concat(F.array_repeat(F.lit(-1), WINDOW), F.slice(codes, 1, F.size(codes) - WINDOW))
    steps = F.transform(F.arrays_zip(codes.alias("enters"), left.alias("leaves")), lambda step, at: F.struct(
        step["enters"].alias("enters"), step["leaves"].alias("leaves"), at.alias("at")))
    begin = F.struct(most.alias("most"), F.array_repeat(F.lit(0), _N_CODES).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(steps, begin, lambda s, step: slide(s, step["enters"], step["leaves"], step["at"]),
                       lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _without_harmless_parts(text: Column) -> Column:
    """``text`` with spaces in place of UUIDs and sample words; positions stay the same."""
    text = F.when(text.rlike(UUID), F.regexp_replace(text, UUID, " " * 36)).otherwise(text)
    return F.when(text.rlike(f"(?i){_SAMPLES}"), F.regexp_replace(text, SAMPLE_WORD, " ")).otherwise(text)


def secret_spans(text: Column) -> Column:
    """All spans of a text as ``array<struct<start, kind, end>>``, sorted; ``kind`` numbers ``KINDS``."""
    text = F.coalesce(text, F.lit(""))

    def spans(ranges: Column, kind: str) -> Column:
        return F.transform(ranges, lambda r: F.struct(
            r["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), r["end"].alias("end")))

    assigned = F.filter(_ranges(text, ASSIGN), lambda r: F.length(F.regexp_extract(r["found"], ASSIGN, 2)) >= 6)
    candidates = F.filter(_ranges(_without_harmless_parts(text), CANDIDATE),
                          lambda r: ~reduce(Column.__or__, [r["found"].rlike(f"^({a})$") for a in ALLOWED]))
    judged = F.transform(candidates, lambda r: F.struct(r["start"].alias("start"), _random_part(r["found"]).alias("part")))
    looks_random = F.transform(F.filter(judged, lambda r: r["part"]["first"].isNotNull()), lambda r: F.struct(
        (r["start"] + r["part"]["first"]).alias("start"), (r["start"] + r["part"]["last"] + WINDOW).alias("end")))
    return F.array_sort(F.concat(spans(assigned, "assign"), spans(_ranges(text, ACCESS), "access"),
                                 spans(_ranges(text, HEX), "hex"), spans(looks_random, "entropy")))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each run of overlapping spans replaced by ``mask``; unchanged where there are none."""
    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], kept, F.lit(mask)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, begin, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``; its other columns are not read."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document: counts by kind, all spans, and a digest of those of known form."""
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    known = F.filter(spans, lambda s: s["kind"] < KINDS.index("entropy"))
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans"))
