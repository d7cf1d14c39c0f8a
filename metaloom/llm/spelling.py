"""Spelling variants: words that differ by one letter, and the form that most texts use.

If two words differ by one inserted, deleted or replaced letter, then either the
first or the second half of the shorter one stands unchanged at that end of the
other. So each half is looked up exactly, and from there the search goes on across
the other half, where one letter may differ. Both directions use the same kind of
index, an FM-index over the words with delimiters between them: a sorted list of
suffixes in which all that begin with some letters are one interval of ranks, and
the interval for one more letter in front follows from two look-ups. For searches
that start with the first half, words are indexed backwards.

Words that share a half are indexed together, and only there is it looked up. So the
vocabulary can be dealt out over many small indexes, without searching all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaloom.llm.tables import keep

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORDS = r"[A-Za-zÀ-ÿ]+"
# Words in one index, some 50 MB in memory, and how many of them are searched for at once.
INDEXED = 50_000
SEARCHED = 10_000


class SuffixRanks:
    """An FM-index over ``words``, which are distinct and hold no null character."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.alphabet, rank = np.unique(text, return_inverse=True)
        self.size, length = len(text), 1
        at = np.arange(self.size)
        self.word_at = np.cumsum(text == 0) - 1
        while True:  # rank suffixes by 1, 2, 4, ... letters
            key = rank * self.size + rank[(at + length) % self.size] if length < self.size else rank
            self.order = np.argsort(key, kind="stable")
            steps = np.concatenate([[0], np.cumsum(np.diff(key[self.order]) != 0)])
            new = np.empty_like(rank)
            new[self.order] = steps
            if steps[-1] == self.size - 1 or length >= self.size:
                break
            rank, length = new, 2 * length
        self.before = np.searchsorted(self.alphabet, text)[self.order - 1]
        # Ascending: for each letter, the ranks of the suffixes that it stands before.
        self.places = np.sort(self.before * self.size + at)

    def codes(self, words: list[str]) -> np.ndarray:
        """Words of one length as rows of letters; -1 is a letter that the index has not."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        found = np.searchsorted(self.alphabet, text).clip(max=len(self.alphabet) - 1)
        return np.where(self.alphabet[found] == text, found, -1)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that begin with ``letter`` and then as those from low to high."""
        return (np.searchsorted(self.places, letter * self.size + low),
                np.searchsorted(self.places, letter * self.size + high))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of an interval's number and a letter that stands before some suffix of it."""
        letters = len(self.alphabet)
        width = high - low
        tried = np.minimum(width, letters)
        owner = np.repeat(np.arange(len(low)), tried)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(tried) - tried, tried)
        # Read narrow intervals; for wide ones, try each letter.
        letter = np.where(width[owner] > letters, nth, self.before[np.minimum(low[owner] + nth, self.size - 1)])
        owner, letter = np.divmod(np.unique(owner * letters + letter), letters)
        return owner[letter > 0], letter[letter > 0]


def one_letter_off(index: SuffixRanks, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number in ``words``, number in the index) that differ by one letter.

    ``words`` have one length. Of each, the last ``exact`` letters must be the last ones of the
    indexed word, which is as long as it or has one letter more.
    """
    codes = index.codes(words)
    n, length = codes.shape
    clean = np.arange(n)
    low, high = index.extend(np.zeros(n, np.int64), np.full(n, index.size), 0)
    spent = [np.empty(0, np.int64)] * 3  # words that already differ, with their intervals
    for read in range(length + 1):
        free = exact[clean] <= read
        owner, letter = index.branches(low[free], high[free])
        said, lows, highs = clean[free][owner], low[free][owner], high[free][owner]
        lows, highs = index.extend(lows, highs, letter)
        alive = highs > lows
        said, letter, lows, highs = said[alive], letter[alive], lows[alive], highs[alive]
        # The letter is one more than the word has, ...
        spent = [np.concatenate(pair) for pair in zip(spent, (said, lows, highs))]
        if read == length:
            break
        following = codes[:, length - 1 - read]
        alive = following[spent[0]] >= 0
        spent = [column[alive] for column in spent]
        lows_, highs_ = index.extend(spent[1], spent[2], following[spent[0]])
        # ... or it replaces the word's own.
        other = letter != following[said]
        spent = [np.concatenate(pair) for pair in zip(
            (spent[0], lows_, highs_), (said[other], lows[other], highs[other]))]
        spent = [column[spent[2] > spent[1]] for column in spent]
        alive = following[clean] >= 0
        clean = clean[alive]
        low, high = index.extend(low[alive], high[alive], following[clean])
        clean, low, high = (column[high > low] for column in (clean, low, high))
    lows, highs = index.extend(spent[1], spent[2], 0)
    found = highs > lows
    pairs = np.unique(spent[0][found] * index.size + index.word_at[index.order[lows[found]]])
    return np.divmod(pairs, index.size)


def vocabulary(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word and n: words of Latin letters in all texts, capitals A to Z as small letters."""
    words = (documents.select(F.explode(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))).alias("word"))
             .where(F.length("word") >= min_length))
    # Counted as written first, so that only distinct words are changed.
    return (words.groupBy("word").agg(F.count("*").alias("n"))
            .groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _by_halves(words: DataFrame) -> DataFrame:
    """Rows to index and to search for, with the end that both must share.

    ``letters`` end with that half; for the first one they are reversed. ``exact`` is its
    length, null in rows that are only there for a shorter word to find.
    """
    length, shorter = F.length("word"), F.length("word") - 1
    first, second = F.floor(length / 2), length - F.floor(length / 2)
    sides = []
    for name, letters, exact, for_shorter in (
            ("first", F.reverse("word"), first, F.floor(shorter / 2)),
            ("second", F.col("word"), second, shorter - F.floor(shorter / 2))):
        own = F.struct(F.lit(name).alias("side"), letters.alias("letters"), exact.cast("int").alias("exact"),
                       F.right(letters, exact.cast("int")).alias("half"))
        other = F.struct(F.lit(name).alias("side"), letters.alias("letters"), F.lit(None).cast("int").alias("exact"),
                         F.right(letters, for_shorter.cast("int")).alias("half"))
        sides += [own, F.when(exact != for_shorter, other)]
    return (words.select("n", F.explode(F.array_compact(F.array(*sides))).alias("at")).select("n", "at.*"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter, in both directions: word, n, near, near_n.

    ``words`` has distinct words of two letters or more, with counts n.
    """
    entries = keep(_by_halves(words), "halves")
    total = entries.count()
    # A half of too many words is dealt out over several indexes, each searched for all of them.
    # There are fewer such halves than there are indexes, so their list is small.
    large = (entries.groupBy("side", "half").agg(F.ceil(F.count("*") / INDEXED).alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("letters"), parts)
    dealt = (entries.join(F.broadcast(large), ["side", "half"], "left")
             .withColumn("bucket", F.pmod(F.xxhash64("half"), F.lit(1 + total // INDEXED)))
             .withColumn("own", own)
             .withColumn("part", F.explode(F.when(F.col("exact").isNull(), F.array("own"))
                                           .otherwise(F.sequence(F.lit(0).cast("bigint"), parts - 1))))
             .select("side", "bucket", "part", "letters", "n", "exact", (F.col("own") == F.col("part")).alias("indexed")))

    def search(rows: pa.Table) -> pa.Table:
        held = rows.filter(rows["indexed"]).group_by("letters").aggregate([("n", "max")])
        asked = rows.filter(rows["exact"].is_valid())
        names = ["side", "exact", "letters", "n", "near", "near_n"]
        found = [pa.table([pa.array([], t) for t in (pa.string(), pa.int32(), pa.string(), pa.int64(), pa.string(),
                                                      pa.int64())], names=names)]
        if len(held) and len(asked):
            index = SuffixRanks(held["letters"].to_pylist())
            lengths = np.array([len(w) for w in asked["letters"].to_pylist()])
            for length in np.unique(lengths):
                alike = np.flatnonzero(lengths == length)
                for start in range(0, len(alike), SEARCHED):
                    batch = asked.take(alike[start:start + SEARCHED])
                    mine, theirs = one_letter_off(index, batch["letters"].to_pylist(), batch["exact"].to_numpy())
                    batch, other = batch.take(mine), held.take(theirs)
                    found.append(pa.table([batch["side"], batch["exact"], batch["letters"], batch["n"],
                                           other["letters"], other["n_max"]], names=names))
        return pa.concat_tables(found)

    found = (dealt.groupBy("side", "bucket", "part").applyInArrow(
        search, "side string, exact int, letters string, n bigint, near string, near_n bigint"))
    longer = F.length("near") > F.length("letters")
    # One letter more, right between the halves, is found from both sides.
    rest = F.length("letters") - F.col("exact")
    between = (F.col("side") == "second") & longer & (F.left("near", rest) == F.left("letters", rest))
    word, near = (F.when(F.col("side") == "first", F.reverse(c)).otherwise(F.col(c)) for c in ("letters", "near"))
    one_way = F.struct(word.alias("word"), "n", near.alias("near"), "near_n")
    other_way = F.struct(near.alias("word"), F.col("near_n").alias("n"), word.alias("near"), F.col("n").alias("near_n"))
    return (found.where(~between).select(F.explode(F.when(longer, F.array(one_way, other_way))
                                                   .otherwise(F.array(one_way))).alias("pair")).select("pair.*"))


def _roots(links: DataFrame) -> DataFrame:
    """word and root, where its forms end. Each pass doubles how far a word sees."""
    links = keep(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "links")
    while links.where("moved").take(1):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = keep(links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
    return links.drop("moved")


def group_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """Each word's usual spelling: word, n, n_near, form, form_n, root.

    ``words`` has distinct words and their counts n. n_near is how many words differ from
    it by one letter. form is the most frequent of these (of ties, the first in code-point
    order), if it is at least ``factor`` times as frequent as the word, else null. root is where the
    word's form, its form's form and so on end: the name of the group. With a ``factor``
    over 1, forms can't go round in circles.
    """
    words = keep(words.select("word", "n"), "words")
    none = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near")))
    usual = F.col("best.rank") <= -factor * F.col("n")
    forms = keep(near_words(words).union(none).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                F.when(usual, -F.col("best.rank")).alias("form_n")), "forms")
    return (forms.join(_roots(forms.where("form IS NOT NULL")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))


def group_spellings(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``group_variants`` of the words in all documents that are long and frequent enough.

    Null and empty texts have no words; repeated rows count each time; other columns are
    ignored. Without such words the result is empty.
    """
    return group_variants(vocabulary(documents, min_length, min_count))
