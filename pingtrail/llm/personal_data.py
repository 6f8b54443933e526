"""Personal data in texts: identifiers with a known form, and others found by the contexts they stand in.

E-mail and IP addresses, card and phone numbers have patterns. They are also
the seeds of a bootstrap: the words around them become lexical patterns, and a
pattern is trusted if it surrounds many known identifiers and hardly any
ordinary words. Whatever else stands in trusted patterns becomes known in turn,
until nothing new is found. Words are ordinary if they mostly stand elsewhere.
Patterns of words so common that they meet by chance are never in question.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.common import read_documents
from pingtrail.session import broadcast_if_small, written_once

# Stands for a match's borders while a text is cut up; no pattern below matches it.
MARK, OTHER_MARK = "\u0001", "\u0002"

# The patterns take whole runs and never give characters back, which finds the same matches in linear time. A match
# begins where a run of its first characters does, or right after the match before it.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# A space within an identifier that is written in groups.
GROUP_SPACE = r" (?=[0-9(-])(?<=[0-9)-] )"
# What does not belong to a word at its ends.
AROUND = " \t\n\u000b\f\r.,;:!?()[]{}<>\"'`*"

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    # kind: characters it needs, pattern, check
    "email": ("@", EMAIL, lambda v: F.lit(True)),
    "ip": ("[0-9][.]", IP, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    "card": ("[0-9][ -]?[0-9]", CARD, lambda v: F.length(_digits(v)).between(14, 19)
             & F.call_function("luhn_check", _digits(v))),
    "phone": (r"\+[0-9]", PHONE, lambda v: F.length(_digits(v)).between(10, 15)),
}
CONTEXT = "context"  # the kind of identifiers that only their contexts give away

# Known strings among the known and the ordinary ones that a trusted pattern surrounds: their share and number.
MIN_SCORE = 0.9
MIN_KNOWN = 3
# A word is ordinary if a smaller share of its places than this is within one of the patterns in question.
MIN_INSIDE = 0.25
# A pattern is in question if its two words would by chance surround at most so many places for each known string.
MAX_CHANCE = 10


def matches(text: Column, needs: str, pattern: str) -> Column:
    """(start, end, value) of every match, in code points; only texts with a match of the cheaper `needs` are cut up."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{MARK}$1{MARK}"), MARK)

    def add(seen: Column, part: Column) -> Column:
        end = seen.at + F.length(part)
        match = F.struct(seen.at.alias("start"), end.alias("end"), part.alias("value"))
        return F.struct(end.alias("at"), (~seen.inside).alias("inside"),
                        F.when(seen.inside, F.concat(seen.found, F.array(match))).otherwise(seen.found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("found"))
    return F.when(text.rlike(needs), F.aggregate(parts, start, add, lambda seen: seen.found)).otherwise(none)


def _of_kind(text: Column, place: int, kind: str) -> Column:
    needs, pattern, valid = KINDS[kind]
    return F.transform(F.filter(matches(text, needs, pattern), lambda m: valid(m.value)), lambda m: F.struct(
        m.start.alias("start"), F.lit(place).alias("place"), m.end.alias("end"), F.lit(kind).alias("kind"),
        m.value.alias("value")))


def _has_known_form(word: Column) -> Column:
    """Whether an identifier of a known form is in a word."""
    value = F.translate(word, OTHER_MARK, " ")
    return value.rlike("[@0-9]") & (F.size(F.concat(*(_of_kind(value, 0, kind) for kind in KINDS))) > 0)


def _split(text: Column) -> Column:
    """The words of a text in lower case. An identifier in groups of digits is one word."""
    return F.split(F.regexp_replace(F.lower(text), GROUP_SPACE, OTHER_MARK), r"\s+")


def _trimmed(word: Column) -> Column:
    return F.btrim(word, F.lit(AROUND))


def _words(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at, word, value, patterns): every word of every text, and its patterns.

    `value` is the hash of the word without what is around it, as `_trimmed` tells.
    The patterns are the two words before, and the words on both sides, each as
    (pattern, left, right) hashes.
    """
    none, nothing = F.xxhash64(F.lit("")), F.col("value") == F.xxhash64(F.lit(""))

    def pattern(kind: int, left: str, right: str) -> Column:
        a, b = F.col(left), F.col(right)
        return F.when((a != none) & (b != none), F.struct(
            F.xxhash64(F.lit(kind), a, b).alias("pattern"), a.alias("left"), b.alias("right")))

    # Each word takes the hashes of its neighbours along, so that no row holds the whole text.
    return texts.select("doc_id", "text_hash", _split(F.col("text")).alias("word")) \
        .select("*", F.transform("word", lambda word: F.xxhash64(_trimmed(word))).alias("value")) \
        .select("doc_id", "text_hash", F.posexplode(F.arrays_zip(
            "word", "value", F.concat(F.array(none), "value").alias("before"),
            F.concat(F.array(none, none), "value").alias("second"),
            F.slice("value", 2, F.size("value")).alias("after"))).alias("at", "w")) \
        .select("doc_id", "text_hash", "at", "w.*").filter(~nothing).select(
            "doc_id", "text_hash", "at", "word", "value",
            F.array(pattern(0, "second", "before"), pattern(1, "before", "after")).alias("patterns"))


def _word_counts(texts: DataFrame) -> DataFrame:
    """(value, count): how often each word, by its hash, stands anywhere."""
    words = texts.select(F.explode(_split(F.col("text"))).alias("word")).select(_trimmed(F.col("word")).alias("word"))
    return words.filter("word != ''").groupBy(F.xxhash64("word").alias("value")).count()


def _in_question(stands: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """The patterns around enough known strings whose words do not meet that often by chance."""
    patterns = stands.groupBy("pattern", "left", "right").agg(F.count_distinct("value").alias("known")) \
        .filter(F.col("known") >= MIN_KNOWN)
    for side in ("left", "right"):
        patterns = patterns.join(counts.select(F.col("value").alias(side), F.col("count").alias(f"{side}_count")), side)
    by_chance = F.col("left_count") / total * F.col("right_count")
    return patterns.filter(by_chance <= MAX_CHANCE * F.col("known")).select("pattern")


def _spans_at(text: Column, places: Column) -> Column:
    """The spans of the words of a text at the given places, counted as `_words` does."""
    parts = F.split(F.regexp_replace(text, GROUP_SPACE, OTHER_MARK), r"(?<=\s)(?=\S)")

    def span(parts: Column, at: Column) -> Column:
        part = F.get(parts, at)
        start = F.length(F.array_join(F.slice(parts, 1, at), "")) + F.length(part) - F.length(F.ltrim(part, F.lit(AROUND)))
        return F.struct(start.alias("start"), F.lit(len(KINDS)).alias("place"),
                        (start + F.length(F.btrim(part, F.lit(AROUND)))).alias("end"), F.lit(CONTEXT).alias("kind"))

    # The array of one binds the parts, which are thus cut once and not for each place.
    return F.transform(F.array(parts), lambda cut: F.transform(places, lambda at: span(cut, at)))[0]


def _bootstrap(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at): all places of strings without a known form that trusted patterns surround."""
    words = _words(texts)
    counts = written_once(_word_counts(texts), "word-counts")
    total = counts.agg(F.sum("count")).first()[0]
    seeds = words.filter(F.col("word").rlike("[@0-9]")).filter(_has_known_form(_trimmed(F.col("word"))))
    stands = written_once(seeds.select(F.explode("patterns").alias("p"), "value").filter("p is not null")
                          .select("p.*", "value").distinct(), "stands")
    tried, found, places = stands.select("pattern").limit(0), stands.select("value").limit(0), None
    while True:
        patterns = written_once(_in_question(stands, counts, total).join(tried, "pattern", "left_anti"), "patterns")
        if patterns.isEmpty():
            break
        tried = tried.unionByName(patterns)
        inside = written_once(
            words.select("value", "word", F.explode("patterns.pattern").alias("pattern"))
            .join(broadcast_if_small(patterns), "pattern").groupBy("pattern", "value")
            .agg(F.count(F.lit(1)).alias("inside"), F.min("word").alias("word"))
            .join(found.withColumn("found", F.lit(True)), "value", "left")
            .select("pattern", "value", "inside", (F.col("found").isNotNull() | _has_known_form(_trimmed(F.col("word")))).alias("known")),
            "inside")
        unseen = inside.filter("not known").groupBy("value").agg(F.max("inside").alias("inside"))
        ordinary = written_once(counts.join(broadcast_if_small(unseen), "value").select(
            "value", (F.col("inside") < MIN_INSIDE * F.col("count")).alias("ordinary")), "ordinary")
        judged = inside.join(ordinary, "value", "left")
        known, others = F.count_if("known"), F.count_if("ordinary")
        trusted = judged.groupBy("pattern").agg(known.alias("known"), others.alias("others")) \
            .filter(F.col("known") >= MIN_SCORE * (F.col("known") + F.col("others"))).select("pattern")
        new = written_once(judged.filter("not ordinary").join(trusted, "pattern", "left_semi").select("value").distinct(),
                           "new")
        if new.isEmpty():
            break
        found = found.unionByName(new)
        here = written_once(words.join(broadcast_if_small(new), "value").select(
            "doc_id", "text_hash", "at", "value", "patterns"), "places")
        places = here if places is None else places.unionByName(here)
        stands = stands.unionByName(here.select(F.explode("patterns").alias("p"), "value").filter("p is not null")
                                    .select("p.*", "value").distinct())
    places = words.select("doc_id", "text_hash", "at").limit(0) if places is None else places
    return places.select("doc_id", "text_hash", "at")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, spans): all personal data of each row's whole text.

    `spans` is an array of (start, place, end, kind) in code points, end
    exclusive, ordered by start and by the place of the kind: those of a known
    form, and those of kind `context` that the bootstrap adds where no other
    span lies. Null and empty texts have none. Repeated rows have equal results.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), MARK, OTHER_MARK)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), text.alias("text"))
    spans = written_once(texts.select("doc_id", "text_hash", F.transform(F.array_sort(F.concat(
        *(_of_kind(F.col("text"), place, kind) for place, kind in enumerate(KINDS)))), lambda s: F.struct(
            s.start.alias("start"), s.place.alias("place"), s.end.alias("end"), s.kind.alias("kind"))).alias("spans")),
        "spans")
    places = written_once(_bootstrap(texts).groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("places")), "places")
    added = texts.alias("t").join(places.alias("p"), F.expr("t.doc_id <=> p.doc_id and t.text_hash = p.text_hash")) \
        .groupBy("t.doc_id", "t.text_hash").agg(F.first(_spans_at(F.col("text"), F.col("places"))).alias("added"))
    free = F.filter("added", lambda m: ~F.exists("spans", lambda s: (s.start < m.end) & (m.start < s.end)))
    return spans.alias("s").join(added.alias("a"), F.expr("s.doc_id <=> a.doc_id and s.text_hash = a.text_hash"), "left") \
        .select("s.doc_id", "s.text_hash", F.when(F.col("added").isNull(), F.col("spans")).otherwise(
            F.array_sort(F.concat("spans", free))).alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with each piece of personal data in its text replaced by its kind, such as `[EMAIL]`.

    Spans that overlap are replaced as one, under the name of the first.
    """
    found = find_personal_data(docs, id_col, text_col).filter("size(spans) > 0") \
        .groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans"))
    text = docs[text_col]

    def replace(done: Column, span: Column) -> Column:
        piece = F.concat(done.out, F.substring(text, done.at + 1, span.start - done.at), F.lit("["), F.upper(span.kind),
                         F.lit("]"))
        return F.struct(F.greatest(done.at, span.end).alias("at"),
                        F.when(span.start >= done.at, piece).otherwise(done.out).alias("out"))

    cleaned = F.aggregate(found["spans"], F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                          lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text))))
    same = docs[id_col].eqNullSafe(found["doc_id"]) & (F.xxhash64(text) == found["text_hash"])
    return docs.join(found, same, "left").select(*(
        F.when(found["spans"].isNull(), text).otherwise(cleaned).alias(text_col) if c == text_col else docs[c]
        for c in docs.columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each known form it has, a digest of those spans, and all spans."""
    found = find_personal_data(read_documents(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("spans", lambda s: s.kind != CONTEXT)
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
