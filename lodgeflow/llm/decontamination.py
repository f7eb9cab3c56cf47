"""Find benchmark questions in texts, also with other numbers, names or units.

Words are canonicalised: each number, name (words with capitals) and unit becomes
one typed placeholder, however many words it has.  Windows of canonical words are
hashed and joined between texts and benchmark items.  A text that shares enough
windows with an item on neighbouring diagonals is compared again word by word: each number or name of the item must
stand for one and the same value throughout, else the match is a coincidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.arrays import bind, window_hashes
from lodgeflow.llm.scratch import Scratch
from lodgeflow.operators.skew import broadcast_if_small

PARTING = r"[^\p{L}\p{N}]+"
WINDOW = 8
# A window must hold so many words that are no placeholder, and an item so many windows in a row.
MIN_LITERAL = 4
MIN_WINDOWS = 3
# Shared windows count together if their diagonals are at most so many tokens apart.
MAX_SHIFT = 4
MAX_BROADCAST_WINDOWS = 1_000_000
MAX_BROADCAST_MATCHES = 100_000
# Shorter items, such as a bare "Yes", say nothing about where a text comes from.
MIN_ITEM_WORDS = 4
NUMBER, NAME, UNIT = "0", "Name", "Unit"
UNITS = ["cm", "day", "days", "dollars", "euros", "feet", "g", "grams", "hour", "hours", "inches", "kg", "km", "l",
         "liters", "m", "metres", "meters", "miles", "minutes", "mm", "months", "pounds", "seconds", "weeks", "years"]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), PARTING), "")


def _kinds(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(F.translate(w, "0123456789", "") == "", NUMBER)
                       .when(F.lower(w) != w, NAME).when(w.isin(UNITS), UNIT).otherwise(w))


def _begins(kinds: Column, kind: Column, i: Column) -> Column:
    """Whether word ``i`` begins a token: number words in a row are one token, and so are name words."""
    return ~kind.isin(NUMBER, NAME) | ~kind.eqNullSafe(F.get(kinds, i - 1))


def canonical(words: Column) -> Column:
    """Tokens of a text: plain words, and one placeholder for each number, name or unit, however many words it has."""
    return bind(_kinds(words), lambda kinds: F.filter(kinds, lambda k, i: _begins(kinds, k, i)))


def _valued(words: Column) -> Column:
    """The tokens of :func:`canonical` with their first word's place and all their words."""
    def tokens(words: Column) -> Column:
        placed = bind(_kinds(words), lambda kinds: F.array_compact(F.transform(
            kinds, lambda k, i: F.when(_begins(kinds, k, i), F.struct(k.alias("kind"), i.alias("first"))))))
        return bind(placed, lambda found: F.transform(found, lambda t, i: F.struct(
            t["kind"].alias("kind"), t["first"].alias("first"),
            F.slice(words, t["first"] + 1, F.coalesce(F.get(found, i + 1)["first"], F.size(words)) - t["first"]).alias("value"))))

    return bind(words, tokens)


def _lower(words: Column) -> Column:
    return F.transform(words, lambda w: F.lower(w))


def _item_windows(items: DataFrame) -> DataFrame:
    """Hash and place of each window with enough plain words, in both forms, and ``usable``, their number.

    Items with few such windows also get the hash of their first words (form 1 + number of words).
    """
    forms = items.select("item_id", "item_words", F.posexplode(F.array(canonical(F.col("item_words")), canonical(_lower(F.col("item_words"))))).alias("form", "plain"))
    hashes = F.transform(window_hashes(F.col("plain"), WINDOW), lambda h, i: F.struct(i.alias("place"), h.alias("window")))
    good = F.filter(hashes, lambda x: F.size(F.filter(F.slice("plain", x["place"] + 1, WINDOW), lambda w: ~w.isin(NUMBER, NAME, UNIT))) >= MIN_LITERAL)
    forms = forms.withColumn("good", good).withColumn("usable", F.size("good"))
    size = F.least(F.size("item_words"), F.lit(WINDOW))
    first = F.coalesce(*[F.when(size == n, F.get(window_hashes(_lower(F.col("item_words")), n), F.lit(0))) for n in range(1, WINDOW + 1)])
    whole = forms.where((F.col("form") == 0) & (F.col("usable") < MIN_WINDOWS) & (size > 0)).select(
        "item_id", (size + 1).alias("form"), F.lit(1).alias("usable"), F.lit(0).alias("place"), first.alias("window"))
    return forms.select("item_id", "form", "usable", F.explode("good").alias("x")).select("item_id", "form", "usable", "x.*").unionByName(whole)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, whole or in part.

    Returns ``doc_id``, ``item_id``, ``start`` (word of the text where the item
    would begin), ``windows`` (shared windows) and ``covered`` (their share of the
    item's).  Repeated rows give one result.  Null and empty texts, rows without
    an id and items of fewer than ``MIN_ITEM_WORDS`` words match nothing.  Texts
    of any length are searched whole; an empty table on either side gives no rows.  An item with few windows is
    also found as a whole, in any case of letters; it counts as one window then.
    """
    scratch = Scratch(spark, "benchmark-leaks")
    items = (benchmark.where(F.col(item_col).isNotNull())
             .select(F.col(item_col).cast("long").alias("item_id"), words_of(F.col(item_text_col).cast("string")).alias("item_words"))
             .where(F.size("item_words") >= MIN_ITEM_WORDS).distinct())
    windows = scratch.save(_item_windows(items), "item-windows")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"),
                                                        F.col(text_col).cast("string").alias("text"))
    widths = sorted(row["form"] - 1 for row in windows.where("form > 1").select("form").distinct().collect())

    def forms(words: Column) -> Column:
        kinds = [(0, window_hashes(canonical(words), WINDOW)), (1, window_hashes(canonical(_lower(words)), WINDOW)),
                 *[(n + 1, window_hashes(_lower(words), n)) for n in widths]]
        return F.array(*[F.struct(F.lit(form).alias("form"), hashes.alias("hashes")) for form, hashes in kinds])

    places = (texts.select("doc_id", F.explode(bind(words_of(F.col("text")), forms)).alias("x"))
              .select("doc_id", "x.form", F.posexplode("x.hashes").alias("at", "window")))
    hits = scratch.save(places.join(broadcast_if_small(windows, MAX_BROADCAST_WINDOWS), ["form", "window"])
                        .groupBy("doc_id", "item_id", "form", "usable", (F.col("at") - F.col("place")).alias("start"))
                        .agg(F.collect_set("place").alias("places")), "hits")
    # Words put in or left out move the rest of an item to a neighbouring diagonal.
    near = Window.partitionBy("doc_id", "item_id", "form").orderBy("start").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    votes = F.flatten(F.collect_list(F.transform("places", lambda p: F.struct(p.alias("place"), F.col("start").alias("start")))).over(near))
    shared = (hits.where("form < 2").withColumn("votes", F.array_sort(votes)).withColumn("windows", F.size(F.array_distinct("votes.place")))
              .where(F.col("windows") >= F.least(F.lit(MIN_WINDOWS), F.col("usable"))).drop("places"))
    matches = scratch.save(shared, "matches")

    # Only matched texts are read again, to compare the values behind the placeholders.  They meet their matches as
    # plain text; words are told apart after that, in the form that matched.
    found = texts.join(broadcast_if_small(matches.select("doc_id").distinct(), MAX_BROADCAST_WINDOWS), "doc_id", "left_semi")
    met = found.join(broadcast_if_small(matches, MAX_BROADCAST_MATCHES), "doc_id")
    words = bind(words_of(F.col("text")), lambda w: F.when(F.col("form") == 0, w).otherwise(_lower(w)))
    both = (met.select("doc_id", "item_id", "form", "start", "usable", "votes", "windows", F.explode(F.array(_valued(words))).alias("doc_tokens"))
            .join(broadcast_if_small(items.select("item_id", F.posexplode(F.array(
                _valued(F.col("item_words")), _valued(_lower(F.col("item_words"))))).alias("form", "item_tokens"))), ["item_id", "form"]))

    def slot(token: Column, i: Column) -> Column:
        # A token lies on the diagonal of the last shared window that begins at it or before it.
        vote = F.coalesce(F.get(F.filter("votes", lambda v: v["place"] <= i), F.size(F.filter("votes", lambda v: v["place"] <= i)) - 1), F.get("votes", F.lit(0)))
        return F.struct(token.alias("item"), F.get("doc_tokens", i + vote["start"]).alias("doc"), ((i == 0) | (i == F.size("item_tokens") - 1)).alias("edge"))

    # At an item's ends the text's token may also hold words from around the item.
    aligned = F.filter(F.transform("item_tokens", slot), lambda s: s["item"]["kind"].isin(NUMBER, NAME) & (s["doc"]["kind"] == s["item"]["kind"])
                       & ~(s["edge"] & (F.size(s["doc"]["value"]) > F.size(s["item"]["value"]))))
    slots = F.transform(aligned, lambda s: F.struct(s["item"]["value"].alias("item"), s["doc"]["value"].alias("doc")))
    checked = both.select("doc_id", "item_id", F.coalesce(F.get("doc_tokens", F.col("start"))["first"], F.col("start")).alias("start"),
                          "form", "windows", "usable", F.size("item_tokens").alias("length"), slots.alias("slots"))
    values = F.size(F.array_distinct(F.transform("slots", lambda s: s["item"])))
    pairs = F.size(F.array_distinct("slots"))
    # Where the names showed a coincidence, the lower-cased form, which compares none, must not bring it back.
    checked = checked.withColumn("same", pairs <= values + F.floor(values / 4))
    wrong = F.collect_list(F.when((F.col("form") == 0) & ~F.col("same"), F.col("start"))).over(Window.partitionBy("doc_id", "item_id"))
    checked = checked.withColumn("wrong", wrong).where(F.col("same") & (
        (F.col("form") == 0) | ~F.exists("wrong", lambda at: F.abs(at - F.col("start")) <= F.col("length"))))
    leaks = checked.select("doc_id", "item_id", "start", "windows", (F.col("windows") / F.col("usable")).alias("covered"))
    if widths:
        begun = hits.where("form > 1").select("doc_id", "item_id", "start")
        read = texts.join(begun.select("doc_id").distinct(), "doc_id", "left_semi").distinct().select("doc_id", _lower(words_of(F.col("text"))).alias("words"))
        whole = (read.join(begun, "doc_id").join(broadcast_if_small(items.select("item_id", _lower(F.col("item_words")).alias("item"))), "item_id")
                 .where(F.slice("words", F.col("start") + 1, F.size("item")) == F.col("item")))
        leaks = leaks.unionByName(whole.select("doc_id", "item_id", "start", F.lit(1).alias("windows"), F.lit(1.0).alias("covered")))
    return (leaks.groupBy("doc_id", "item_id").agg(F.max(F.struct("covered", "windows", (-F.col("start")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.windows", "best.covered"))
