"""Benchmark decontamination: documents that hold benchmark passages, re-parameterised ones included."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
WINDOW = 8
#: Words that are units when they follow a number.
UNITS = (
    "mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "lb", "oz", "ml", "l", "s", "sec", "min", "h", "hr", "hours", "minutes", "seconds", "days", "weeks",
    "months", "years", "miles", "meters", "metres", "feet", "inches", "pounds", "grams", "liters", "litres", "percent", "dollars", "cents", "euros", "usd", "eur",
)
#: Above this many benchmark windows the join shuffles instead of broadcasting them.
BROADCAST_WINDOWS = 2_000_000


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def template_hashes(words: Column, names: bool = True) -> Column:
    """A hash for each word, with typed placeholders for numbers, units after numbers, and capitalised words.

    Words in capitals throughout are read as ordinary words; without ``names``, all
    capitalised words are, so that the letter case makes no difference.
    """
    def one(word: Column, at: Column) -> Column:
        low = F.lower(word)
        name = (low != word) & ((F.upper(word) != word) | (F.length(word) == 1))
        unit = low.isin(*UNITS) & F.coalesce(_is_number(F.get(words, at - 1)), F.lit(False))
        kind = F.when(_is_number(word), F.lit("<number>"))
        kind = kind.when(name, F.lit("<name>")) if names else kind
        return F.xxhash64(kind.when(unit, F.lit("<unit>")).otherwise(low))

    return F.transform(words, one)


def _windows(texts: DataFrame, key: str, at: str) -> DataFrame:
    """Columns ``key``, the first word's number ``at``, and ``window`` for every run of WINDOW words of a text.

    A run that holds names has two windows: with placeholders for them, and with the names in lower case.
    """
    rows = texts.select(key, F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words")).where(F.size("words") >= WINDOW)
    rows = rows.select(key, template_hashes(F.col("words")).alias("named"), template_hashes(F.col("words"), names=False).alias("plain"))
    starts = F.sequence(F.lit(1), F.size("plain") - WINDOW + 1)
    run = lambda hashes, k: F.xxhash64(F.slice(hashes, k, WINDOW))
    rows = rows.select(key, F.posexplode(F.transform(starts, lambda k: F.struct(run("named", k).alias("named"), run("plain", k).alias("plain")))).alias(at, "run"))
    both = F.when(F.col("run.named") == F.col("run.plain"), F.array("run.plain")).otherwise(F.array("run.named", "run.plain"))
    return rows.select(key, at, F.explode(both).alias("window"))


def _short_runs(texts: DataFrame, key: str, at: str, sizes: list[int]) -> DataFrame:
    """As :func:`_windows`, for runs of ``sizes`` words as they are, in lower case."""
    rows = texts.select(key, F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower).alias("words")).where(F.size("words") > 0)
    runs = F.transform(F.sequence(F.lit(1), F.size("words")), lambda k: F.array(*(F.xxhash64(F.slice("words", k, n)) for n in sizes)))
    return rows.select(key, F.posexplode(runs).alias(at, "runs")).select(key, at, F.explode("runs").alias("window"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def verbatim_run(item: Column, doc: Column) -> Column:
    """The length of the longest run of equal words at equal places."""
    places = F.sequence(F.lit(0), F.size(item) - 1)
    breaks = F.concat(F.array(F.lit(-1)), F.filter(places, lambda k: ~F.get(item, k).eqNullSafe(F.get(doc, k))), F.array(F.size(item)))
    return _once(breaks, lambda b: F.array_max(F.transform(b, lambda x, k: F.coalesce(F.get(b, k + 1) - x - 1, F.lit(0)))))


def held_words(item: Column, doc: Column, starts: Column) -> Column:
    """Count the words in matching windows whose values are filled in consistently.

    ``item`` and ``doc`` are aligned lower-case words, ``starts`` the first words
    of the matching windows in order.  A value of the item may stay as it is or be
    replaced by one other value, the one that most often stands for it.  Windows
    around any further value do not count.
    """
    within = lambda k, start: (k >= start) & (k < start + WINDOW)
    places = F.filter(F.sequence(F.lit(0), F.size(item) - 1), lambda k: (F.get(item, k) != F.get(doc, k)) & ~F.get(item, k).isin(*UNITS) & F.exists(starts, lambda s: within(k, s)))
    changed = F.transform(places, lambda k: F.struct(k.alias("at"), F.get(item, k).alias("old"), F.get(doc, k).alias("new")))

    def rank(all_changed: Column, c: Column) -> Column:
        same = F.filter(all_changed, lambda o: (o["old"] == c["old"]) & (o["new"] == c["new"]))
        return _once(same, lambda s: F.struct(F.size(s), -s[0]["at"]))

    ranked = _once(changed, lambda all_changed: F.transform(all_changed, lambda c: F.struct(c["at"].alias("at"), c["old"].alias("old"), rank(all_changed, c).alias("rank"))))
    wrong = _once(ranked, lambda r: F.filter(r, lambda c: F.exists(r, lambda o: (o["old"] == c["old"]) & (o["rank"] > c["rank"]))))
    good = _once(wrong, lambda w: F.filter(starts, lambda s: ~F.exists(w, lambda c: within(c["at"], s))))
    width = F.least(F.lit(WINDOW), F.size(item))
    return _once(good, lambda g: F.aggregate(F.transform(g, lambda x, k: F.least(width, F.coalesce(F.get(g, k + 1) - x, width))), F.lit(0), lambda total, n: total + n))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_cover: float = 0.5, verbatim_words: int = 30) -> DataFrame:
    """Find documents that hold at least ``least_cover`` of a benchmark item's words in place, or ``verbatim_words`` of them in a row.

    Returns ``doc_id``, ``item_id``, ``cover`` (share of the item's words that
    lie in matching windows) and ``first_word`` (where the item starts in the
    document, by word number), one row per document and item; documents that
    hold nothing have no row.

    Windows of eight template words are joined by their hash, in any letter case.  Windows with the
    same distance between document and item form one alignment.  Of these, the
    windows count whose placeholders are filled consistently (:func:`held_words`).

    Items of fewer than eight words are searched for as a whole, with their own
    names and numbers: with others they would be found in unrelated texts.

    Null texts hold nothing, and rows without an id are not reported.  Repeated
    rows change nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    short = items.select("item_id", F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower).alias("words")).where(F.size("words").between(1, WINDOW - 1))
    sizes = sorted(r[0] for r in short.select(F.size("words")).distinct().collect())  # at most seven
    wanted = _windows(items, "item_id", "item_at").unionByName(short.select("item_id", F.lit(0).alias("item_at"), F.xxhash64("words").alias("window"))).distinct()
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    windows = _windows(docs, "doc_id", "doc_at")
    windows = windows.unionByName(_short_runs(docs, "doc_id", "doc_at", sizes)) if sizes else windows
    met = windows.join(wanted, "window")
    aligned = met.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(F.array_sort(F.collect_set("item_at")).alias("at"))  # at most one for each word of the item

    # Only documents with a match are read again, for the words behind the placeholders.
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    both = aligned.join(docs.select("doc_id", words.alias("doc_words")), "doc_id").join(items.select("item_id", words.alias("item_words")), "item_id")
    first, last = F.get("at", F.lit(0)), F.get("at", F.size("at") - 1) + WINDOW
    part = lambda c, start: F.transform(F.slice(c, start + 1, last - first), F.lower)
    # Generated columns are computed once; projections would repeat the slices for each word.
    both = both.select("doc_id", "item_id", "shift", F.inline(F.array(F.struct(
        F.size("item_words").alias("n_words"), F.transform("at", lambda x: x - first).alias("starts"),
        part("item_words", first).alias("item"), part("doc_words", first + F.col("shift")).alias("doc")))))
    item, doc = F.col("item"), F.col("doc")
    kept = both.select("doc_id", "item_id", "shift", F.inline(F.array(F.struct(
        (held_words(item, doc, F.col("starts")) / F.col("n_words")).alias("cover"), verbatim_run(item, doc).alias("run"))))).where("cover > 0").distinct()
    best = kept.groupBy("doc_id", "item_id").agg(F.least(F.sum("cover"), F.lit(1.0)).alias("cover"), F.max_by("shift", "cover").alias("first_word"), F.max("run").alias("run"))
    return best.where((F.col("cover") >= least_cover) | (F.col("run") >= verbatim_words)).drop("run")
