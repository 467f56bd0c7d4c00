"""Fingerprints of texts from the words that follow very common ones.

At each anchor, a very common word, a chain starts: the anchor and the next
two content words.  Articles hold many anchors, while menus and lists hold few, so
the set of chains follows the prose.  One content word in four, picked by its
hash, starts a chain too, with the next one: so texts of any language, and parts
without an anchor, are in the fingerprint as well.  Two fingerprints are as alike
as their sets (Jaccard).  Only built-in expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import key_cells, with_small, written

#: Very common words of English, German, French, Spanish, Italian, Portuguese and Dutch.
ANCHORS = tuple(dict.fromkeys((
    "the a an and of to in is was are were be it that this for on with as at by from or not "
    "der die das den dem des ein eine einen und ist war sind von zu im mit auf für nicht es sich "
    "le la les un une et est était sont de du au aux dans que qui pour sur pas ne "
    "el los las una y es era son del en por con para se no lo "
    "il gli di che è per non sono della o os um uma e do da em não het een van dat niet op te").split()))
#: One content word in so many starts a chain.
PICKED = 4
#: Letters of scripts that put no spaces between words; each stands for a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
CELL_BYTES = 16 << 20


def bound(value: Column, use) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def content_words(text: Column, anchors: tuple[str, ...] = ANCHORS) -> Column:
    """The content words of a text, lower-cased; anchors before a word are joined to it by _.

    The start of a text counts as an anchor, so every text with a word has a chain.
    """
    words = F.regexp_replace(F.lower(text), rf"({UNSPACED})[^\p{{L}}\p{{M}}\p{{N}}]*|[^\p{{L}}\p{{M}}\p{{N}}]+", "$1 ")
    joined = F.regexp_replace(F.concat(F.lit(" "), F.trim(words)), f"(?<= )({'|'.join(anchors)}) ", "$1_")
    return F.split(F.concat(F.lit("^_"), F.ltrim(joined)), " ")


def signatures(words: Column) -> Column:
    """The sorted distinct chains of a column of content words, as 32-bit hashes."""
    starts = lambda word: F.contains(word, F.lit("_")) | (F.pmod(F.hash(word), F.lit(PICKED)) == 0)
    chain = lambda word, after: F.when(starts(word), F.hash(F.substring_index(word, "_", -2), F.substring_index(after, "_", -1)))
    return F.sort_array(F.array_distinct(F.array_compact(F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), chain))))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two sets of signatures; 1 for two empty ones."""
    shared = F.size(F.array_intersect(left, right))
    either = F.size(left) + F.size(right) - shared
    return F.when(either == 0, 1.0).otherwise(shared / either)


def spelled(spots: Column) -> Column:
    """A fingerprint as text: its signatures in hexadecimal digits, 8 each."""
    return F.array_join(F.transform(spots, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_spots(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the signatures of a text column; a null or blank text has none."""
    found = lambda words: F.when(F.element_at(words, 1) == "^_", F.array().cast("array<int>")).otherwise(signatures(words))
    return docs.withColumn(name, bound(content_words(F.coalesce(F.col(text), F.lit(""))), found))


def near_pairs(docs: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs of fingerprints that are alike by `least` or more: (key_a, key_b, likeness), and no pair of equal ones.

    Documents of one fingerprint are stood for by the smallest key.  Sets are
    put in partitions by length, so wide that a match lies in the same or the
    next one.  Within those, sets meet by one of their first signatures; two
    sets that share none of these cannot be alike enough.
    """
    sets = with_spots(docs.select(docs[key].alias("key"), docs[text].alias("text")), "text", "spots").where(F.size("spots") > 0)
    sets = written(sets.groupBy(F.sha2(spelled(F.col("spots")), 256)).agg(F.min(F.struct("key", "spots")).alias("one")).select("one.*"), "spot-sets")
    length = F.size("spots")
    level = F.floor(F.log(length) / F.lit(math.log(1 / least)) + 1e-9).cast("int")
    first = F.slice("spots", F.lit(1), (length - F.ceil(length * F.lit(least) - 1e-9) + 1).cast("int"))
    probes = sets.select("key", length.alias("length"), level.alias("level"), F.explode(first).alias("spot"))
    left = probes.toDF("key_a", "length_a", "level", "spot")
    right = probes.withColumn("level", F.explode(F.array(F.col("level"), F.col("level") + 1))).toDF("key_b", "length_b", "level", "spot")
    close = (F.col("length_b") >= F.col("length_a") * least - 1e-9) & ((F.col("length_b") < F.col("length_a")) | (F.col("length_a") == F.col("length_b")) & (F.col("key_a") < F.col("key_b")))
    pairs = left.join(right, ["level", "spot"]).where(close).select("key_a", "key_b").distinct()
    both = pairs.join(sets.toDF("key_a", "spots_a"), "key_a").join(sets.toDF("key_b", "spots_b"), "key_b")
    return both.select("key_a", "key_b", likeness(F.col("spots_a"), F.col("spots_b")).alias("likeness")).where(F.col("likeness") >= least - 1e-9)


def with_next(docs: DataFrame, columns: list[str], key: str, text: str) -> DataFrame:
    """Adds next_<column>: the values of the next document by ascending key; the first one follows the last.

    Documents are ordered within cells of neighbouring keys.  The first of each
    cell also stands, as a guest, at the end of the cell before it.
    """
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)) + 1
    order = F.struct(F.col(key), F.xxhash64(text))
    placed = docs.withColumn("_cell", key_cells(docs, key, size, CELL_BYTES)).withColumn("_order", order)
    firsts = placed.groupBy("_cell").agg(F.min("_order").alias("_first"))
    all_cells = Window.partitionBy().orderBy("_cell")
    before = F.coalesce(F.lag("_cell").over(all_cells), F.max("_cell").over(Window.partitionBy()))
    firsts = written(firsts.select(F.col("_cell").alias("_own"), "_first", before.alias("_before")), "cell-firsts")
    joined = with_small(placed, firsts, F.col("_cell") == F.col("_own"))
    guest = F.col("_order").eqNullSafe(F.col("_first"))
    spread = joined.withColumn("_guest", F.explode(F.when(guest, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    spread = spread.withColumn("_cell", F.when(F.col("_guest"), F.col("_before")).otherwise(F.col("_cell")))
    ahead = Window.partitionBy("_cell").orderBy("_guest", "_order")
    return spread.withColumns({f"next_{c}": F.lead(c).over(ahead) for c in columns}).where("NOT _guest").drop("_cell", "_order", "_own", "_first", "_before", "_guest")


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts, of edited copies and their likeness, to judge how well fingerprints hold.

    The last quarter of a text, by characters, is replaced by as many first ones
    of the next document's, or all that it has.  One row for each row of docs:
    (key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next).  A null text is empty; an empty text has an empty fingerprint.
    """
    texts = docs.select(docs[key], F.coalesce(docs[text], F.lit("")).alias("_text"))
    rows = with_next(with_spots(texts, "_text", "_spots"), ["_text", "_spots"], key, "_text")
    moved = F.floor(F.length("_text") / 4).cast("int")
    edited = F.concat(F.substring(F.col("_text"), F.lit(1), F.length("_text") - moved), F.substring(F.col("next__text"), F.lit(1), moved))
    rows = with_spots(rows.withColumn("_edited", edited), "_edited", "_edited_spots")
    return rows.select(key, F.length("_text").cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"), spelled(F.col("_spots")).alias("fingerprint"),
                       spelled(F.col("_edited_spots")).alias("edited_fingerprint"), likeness(F.col("_spots"), F.col("_edited_spots")).alias("near_edited"),
                       likeness(F.col("_spots"), F.col("next__spots")).alias("near_next"))
