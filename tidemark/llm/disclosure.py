"""Personal data, and the words that give it away.

Emails, IP addresses, card and phone numbers are found by pattern.  Masking them
is not enough when other words near them point to the same value, such as the
name that always stands next to an address.  So the corpus is asked how much a
word tells about a value: the pointwise mutual information of both, as a share of
the information in the value itself.  It nears 1 when the word only ever occurs
beside that value.  Most values occur once or twice, so the estimate is smoothed:
few occurrences tell less than many, but no word is left out for being rare.
A rare word may also stand beside a value by accident.  How often that happens is
read from the corpus, by comparing such words beside values with those elsewhere in
the same texts, and the estimate shrinks by it.  Words above a threshold are generalised, those above a higher one removed.

Everything is a DataFrame expression.  All patterns run in linear time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"[A-Za-z0-9._%+-]"
#: Leftmost matches of each kind.  A match starts where a run starts or where the last match ended, so no run is tried from within.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be worth trying.
HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][0-9 -][0-9 -]", "phone": "[+][0-9]"}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

TERM = r"\p{L}{3,}+"
#: A term that the edge of a context does not cut.
WHOLE_TERM = r"(?<=\P{L})\p{L}{3,}+(?=\P{L})"
#: A stretch of text that ends with a whole word.
STRETCH = r"(?s).{1,1000}\p{L}*+"
#: Characters on each side of a value that count as its context.
CONTEXT_CHARS = 100
#: Texts that every word is taken to be in besides those seen, with each value as common there as in all texts.
UNSEEN_TEXTS = 2
GENERALISE_FROM, REMOVE_FROM = 0.6, 0.9

_SPANS = "array<struct<kind: string, start: bigint, stop: bigint, value: string>>"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", F.when(F.length(digits) <= 19, digits).otherwise("1"))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Valid matches in order, placed by the lengths of the pieces between them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        stop = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), x["match"].alias("value"))
        found = F.when(x["match"].isNotNull() & valid(x["match"]), F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("found"))
    return F.aggregate(pieces, first, step, lambda done: done["found"])


def personal_data(text: Column) -> Column:
    """All values by kind, then place: array of (kind, start, stop, value); positions count code points."""
    none = F.array().cast(_SPANS)
    return F.concat(*(F.when(text.rlike(HINTS[k]), _spans(text, k, PATTERNS[k], lambda m, k=k: _valid(k, m))).otherwise(none) for k in KINDS))


def _even(text: Column) -> Column:
    """``text`` without the dotted capital I, which alone would become two characters in lower case."""
    return F.replace(text, F.lit("\u0130"), F.lit("I"))


def _rebuilt(text: Column, spans: Column, mask: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``mask(span, at)`` for each span in order of place; ``at`` is where the spans before it end."""

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.concat(done["out"], F.array(between, mask(s, done["at"]))).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    # Pieces are joined once at the end; a text that grows value by value would be copied each time.
    return F.aggregate(ordered, first, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))))


def accident_shares(found: DataFrame, near: DataFrame, spread: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many words beside values are there by accident, for words of one class.

    Returns the class of each word of ``found`` (term, n_term, rarity, held_by, capital)
    and the share of each class (rarity, held_by, capital, accident).  A class has words
    that are about as rare, in all texts and in those with a value, and either always
    or not always written with a capital.  Chance puts such words beside a value as
    often as elsewhere in the same text.  Where no text says anything about a class,
    its share is 0.
    """
    spelled = F.explode(F.split("prose", r"\P{L}++")).alias("spelled")
    capital = F.col("spelled").rlike(r"\A\p{Lu}")
    inside = found.dropDuplicates(["copy"]).select("copy", spelled).where(F.length("spelled") >= 3).select("copy", F.lower("spelled").alias("term"), F.lit(1).alias("all"), F.lit(0).alias("near"), capital.alias("capital"))
    beside = near.select("copy", "term", F.lit(0).alias("all"), F.col("n").alias("near"), F.lit(None).cast("boolean").alias("capital"))
    words = inside.unionByName(beside).groupBy("copy", "term").agg(F.sum("all").alias("all"), F.sum("near").alias("near"), F.bool_and("capital").alias("capital"))
    # Contexts of neighbouring values overlap, and would count a word twice.
    words = words.select("copy", "term", "capital", F.least("near", "all").alias("near"), (F.col("all") - F.least("near", "all")).alias("far")).checkpoint()
    step = lambda name: F.floor(F.log2(name)).cast("int")
    seen = words.groupBy("term").agg(F.count("*").alias("n_found"), F.bool_and("capital").alias("capital"))
    classes = seen.join(spread, "term").select("term", "n_term", step("n_term").alias("rarity"), step("n_found").alias("held_by"), "capital").checkpoint()
    texts = words.groupBy("copy").agg(F.sum("near").alias("all_near"), F.sum("far").alias("all_far"))
    # The rates of both places are compared within each text, and texts weigh by what they can tell.
    weight = lambda own, other: F.sum(F.col(own) * F.col(other) / (F.col("all_near") + F.col("all_far")))
    rates = words.drop("capital").join(texts, "copy").join(classes, "term").groupBy("rarity", "held_by", "capital").agg(weight("near", "all_far").alias("here"), weight("far", "all_near").alias("there"))
    share = F.when(F.col("there") == 0, 0.0).when(F.col("there") < F.col("here"), F.col("there") / F.col("here")).otherwise(1.0)
    return classes, rates.select("rarity", "held_by", "capital", share.alias("accident"))


def revealing_terms(documents: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, kind, start, stop, value) of words that disclose a value of their document, wherever they stand in it.

    ``found`` has the values of each document (doc_id, copy, prose, spans), where
    ``prose`` is the text with blanks for its values.  Words and values are counted
    in different texts of all ``documents``, so copies of a document change no score.
    """
    low = F.greatest(F.col("span.start") - CONTEXT_CHARS, F.lit(0))
    # One more character on each side shows whether a word is cut.
    context = F.substring("padded", (low + 1).cast("int"), (F.col("span.stop") + CONTEXT_CHARS - low + 2).cast("int"))
    beside = found.select("copy", F.concat(F.lit(" "), "prose", F.lit(" ")).alias("padded"), F.explode("spans").alias("span")).select("copy", F.lower("span.value").alias("entity"), context.alias("context"))
    # Copies of a text repeat its contexts, which count once.
    terms = beside.distinct().select("copy", "entity", F.explode(F.regexp_extract_all(F.lower("context"), F.lit(WHOLE_TERM), F.lit(0))).alias("term"))
    near = terms.groupBy("copy", "entity", "term").agg(F.count("*").alias("n")).checkpoint()
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("together"))
    # Each text goes on once, as one string of its words: they are fewer than the text is long, and an array would take more room.
    texts = documents.where("text is not null").select(F.xxhash64("text").alias("copy"), F.array_join(F.array_distinct(F.split(F.lower(_even(F.col("text"))), r"\P{L}++")), " ").alias("words")).dropDuplicates(["copy"])
    words = texts.select(F.explode(F.split("words", " ")).alias("term")).where(F.length("term") >= 3)
    spread = words.groupBy("term").agg(F.count("*").alias("n_term"))
    values = found.select("doc_id", "copy", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity"))
    entities = values.groupBy("entity").agg(F.count_distinct("copy").alias("n_entity"))
    total = documents.agg(F.count_distinct(F.xxhash64("text")).alias("total"))
    classes, accidents = accident_shares(found, near, spread)
    scored = pairs.join(classes, "term").join(F.broadcast(accidents), ["rarity", "held_by", "capital"]).join(entities, "entity").join(F.broadcast(total))
    common = F.col("n_entity") / F.col("total")
    given_term = (F.col("together") + UNSEEN_TEXTS * common) / (F.greatest("n_term", "together") + UNSEEN_TEXTS)
    told = (1 - F.col("accident")) * F.log(given_term / common) / -F.log(common)
    chosen = scored.where(F.col("n_entity") < F.col("total")).withColumn("told", told).where(F.col("told") >= GENERALISE_FROM).select("entity", "term", "told", (F.col("n_entity") <= F.col("n_term")).alias("by_value")).checkpoint()
    held = found.select("doc_id", F.explode(F.array_distinct(F.split(F.lower("prose"), r"\P{L}++"))).alias("term")).where(F.length("term") >= 3)
    owners = values.select("doc_id", "entity")
    # Each pair looks for its documents from its rarer side, so a word beside many values doesn't meet all of them everywhere.
    from_value = chosen.where("by_value").join(owners, "entity").join(held, ["doc_id", "term"])
    from_word = chosen.where("not by_value").join(held, "term").join(owners, ["doc_id", "entity"])
    telling = from_value.select("doc_id", "term", "told").unionByName(from_word.select("doc_id", "term", "told")).groupBy("doc_id", "term").agg(F.max("told").alias("told"))
    # Long texts are searched stretch by stretch, since the list of matches is copied as it grows.
    stretches = found.select("doc_id", F.explode(_spans(F.lower("prose"), "stretch", STRETCH, lambda _: F.lit(True))).alias("part"))
    places = stretches.select("doc_id", F.col("part.start").alias("low"), F.explode(_spans(F.col("part.value"), "term", TERM, lambda _: F.lit(True))).alias("t"))
    places = places.select("doc_id", (F.col("low") + F.col("t.start")).alias("start"), (F.col("low") + F.col("t.stop")).alias("stop"), F.col("t.value").alias("term"))
    marked = places.join(telling, ["doc_id", "term"])
    return marked.select("doc_id", F.when(F.col("told") >= REMOVE_FROM, "removed").otherwise("term").alias("kind"), "start", "stop", F.col("term").alias("value"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans, revealing) for every document; both are arrays of (kind, start, stop, value).

    A null text has no spans.  ``doc_id`` must be unique and not null.
    """
    checkpoint_root(documents.sparkSession)
    found = documents.select("doc_id", "text", personal_data(F.coalesce("text", F.lit(""))).alias("spans")).where("size(spans) > 0")
    blank = lambda s, at: F.repeat(F.lit(" "), F.greatest(s["stop"] - F.greatest(s["start"], at), F.lit(0)).cast("int"))
    found = found.select("doc_id", "spans", F.xxhash64("text").alias("copy"), _rebuilt(_even(F.col("text")), F.col("spans"), blank).alias("prose")).checkpoint()
    marked = revealing_terms(documents, found).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "stop", "value"))).alias("revealing"))
    none = F.array().cast(_SPANS)
    spans = found.select("doc_id", "spans").join(marked, "doc_id", "left")
    return documents.select("doc_id").join(spans, "doc_id", "left").select("doc_id", F.coalesce("spans", none).alias("spans"), F.coalesce("revealing", none).alias("revealing"))


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data masked by kind, and revealing words generalised or removed.

    Values become ``[EMAIL]`` and the like; a generalised word becomes ``[NAME]``
    if it is capitalised, else ``[WORD]``.  Where spans overlap, all of their text
    goes.  Null texts stay null, and documents without findings are unchanged.
    """
    found = find_personal_data(documents).where("size(spans) > 0").select("doc_id", F.concat("spans", "revealing").alias("__spans"))
    text = F.col("text")

    def mask(s: Column, at: Column) -> Column:
        capital = F.substring(text, (s["start"] + 1).cast("int"), F.lit(1)).rlike(r"\p{Lu}")
        word = F.when(s["kind"] == "removed", "").when(s["kind"] == "term", F.when(capital, "[NAME]").otherwise("[WORD]"))
        return F.when(s["start"] < at, "").otherwise(F.coalesce(word, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))

    masked = _rebuilt(text, F.col("__spans"), mask)
    joined = documents.join(found, "doc_id", "left").withColumn("text", F.when(F.col("__spans").isNull(), text).otherwise(masked))
    return joined.select(*documents.columns)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.concat_ws(",", F.transform("spans", place)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform(F.concat("spans", "revealing"), place)).alias("spans"),
    )
