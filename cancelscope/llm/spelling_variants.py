"""Spelling variants of words, found in a trie of letter counts.

Letters fall into sixteen groups.  A trie arranges the words by how many
letters of the first group they have, then of the second, and so on.  One
inserted, deleted or replaced letter changes these counts by at most one
deficit and one surplus, so a depth-first search that may spend one of each
meets every near word; the words at its leaves are then compared letter by
letter.

The top of the trie is counted by Spark and cut into lower tries of limited
size.  A search starts at the top and goes on in each lower trie it enters,
wherever that is built.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.sources.storage import stored

# A word is a run of Latin letters; only A to Z have their case removed.
WORD = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is a variant of a near one that is at least so many times as frequent.
FORM_FACTOR = 5

GROUPS = 16
LEAF_WORDS = 6
# A lower trie holds at most 2,000 words, or a 2,000th of all; so at most 2,000 nodes of a level are cut further.
TRIE_WORDS = 2000
MOST_CUTS = 2000


def letter_counts(word: str) -> bytes:
    """How many letters a word has of each group, 255 at most."""
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return bytes(counts) if len(word) < 256 else bytes(min(n, 255) for n in counts)


def one_edit(word: str, other: str) -> bool:
    """Whether one letter less, or another one in its place, turns ``word`` into ``other``."""
    at = 0
    for a, b in zip(word, other):
        if a != b:
            break
        at += 1
    return word[at + 1 :] == other[at + (len(word) == len(other)) :]


def _steps(count: int, deficit: int, surplus: int) -> Iterator[tuple[int, int, int]]:
    """Counts that a search may take next, and what it has left to spend.

    The deficit is spent first.  So of two near words, only the search for the
    longer one, or for the one with the greater counts, meets the other.
    """
    yield count, deficit, surplus
    if deficit:
        if count:
            yield count - 1, 0, surplus
    elif surplus and count < 255:
        yield count + 1, 0, 0


def entered(counts: bytes, cut: dict[bytes, int]) -> Iterator[tuple[bytes, int, int]]:
    """Lower tries that the search for a word enters, with what it has left to spend."""
    waiting = [(b"", 1, 1)]
    while waiting:
        node, deficit, surplus = waiting.pop()
        if len(node) == GROUPS or node not in cut:
            yield node, deficit, surplus
        else:
            waiting += [(node + bytes([n]), d, s) for n, d, s in _steps(counts[len(node)], deficit, surplus)]


def grow(words: list[tuple], level: int) -> list | dict:
    """A trie over (length, letter counts, word, n) entries from ``level`` on."""
    if level == GROUPS or len(words) <= LEAF_WORDS:
        return words
    children: dict[int, list] = {}
    for entry in words:
        children.setdefault(entry[1][level], []).append(entry)
    return {count: grow(entries, level + 1) for count, entries in children.items()}


def search(trie: list | dict, level: int, own: tuple, deficit: int = 1, surplus: int = 1) -> Iterator[tuple]:
    """Entries near ``own`` that rank before it."""
    waiting = [(trie, level, deficit, surplus)]
    while waiting:
        node, level, deficit, surplus = waiting.pop()
        if isinstance(node, dict):
            for count, d, s in _steps(own[1][level], deficit, surplus):
                if (child := node.get(count)) is not None:
                    waiting.append((child, level + 1, d, s))
        else:
            yield from (entry for entry in node if own[0] - entry[0] < 2 and entry < own and one_edit(own[2], entry[2]))


def _cut_nodes(words: DataFrame) -> dict[bytes, int]:
    """Trie nodes with too many words for one lower trie, and how many they have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = Counter(counts[:level] for counts in map(letter_counts, batch.column(0).to_pylist()) for level in range(GROUPS + 1))
            yield pa.record_batch([pa.array(list(nodes), pa.binary()), pa.array(list(nodes.values()), pa.int64())], ["node", "n"])

    most = max(TRIE_WORDS, words.count() // MOST_CUTS)
    nodes = words.select("word").mapInArrow(count, "node binary, n long").groupBy("node").agg(F.sum("n").alias("n"))
    return {bytes(r.node): -(-r.n // most) for r in nodes.where(F.col("n") > most).collect()}


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct words that differ by one letter, each pair once, with ``a_n`` and ``b_n``.

    ``words`` has ``word`` (distinct, not null) and ``n``.
    """
    cut = _cut_nodes(words)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(*(column.to_pylist() for column in batch.columns)):
                counts = letter_counts(word)
                home = next(level for level in range(GROUPS + 1) if level == GROUPS or counts[:level] not in cut)
                # Only words with equal counts in all groups can still be too many; they are split by chance.
                parts = cut.get(counts, 1) if home == GROUPS else 1
                rows.append((counts[:home], hash_part(word, parts), 0, word, n, 1, 1))
                for node, deficit, surplus in entered(counts, cut):
                    rows += [(node, part, 1, word, n, deficit, surplus) for part in range(cut.get(node, 1))]
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows), sent.types)] if rows else [pa.array([], t) for t in sent.types], sent.names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, words_here, trie = None, [], None
        for batch in batches:
            found = []
            for node, part, seeks, word, n, deficit, surplus in zip(*(column.to_pylist() for column in batch.columns)):
                if place != (node, part):
                    place, words_here, trie = (node, part), [], None
                own = (len(word), letter_counts(word), word, n)
                if not seeks:
                    words_here.append(own)
                elif words_here:
                    trie = grow(words_here, len(node)) if trie is None else trie
                    found += [(word, n, near[2], near[3]) for near in search(trie, len(node), own, deficit, surplus)]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, [pa.string(), pa.int64()] * 2)], ["a", "a_n", "b", "b_n"])

    sent = pa.schema([("node", pa.binary()), ("part", pa.int32()), ("seeks", pa.int8()), ("word", pa.string()), ("n", pa.int64()), ("deficit", pa.int8()), ("surplus", pa.int8())])
    routed = words.select("word", "n").mapInArrow(send, "node binary, part int, seeks byte, word string, n long, deficit byte, surplus byte")
    # A lower trie's own words come before the searches that enter it, which pass by one after another.
    routed = routed.repartition("node", "part").sortWithinPartitions("node", "part", "seeks")
    return routed.mapInArrow(find, "a string, a_n long, b string, b_n long")


def hash_part(word: str, parts: int) -> int:
    return sum(map(ord, word)) * 31 % parts if parts > 1 else 0


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each word of each text, lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` its forms lead to.  Each round doubles the way, and forms are five times as frequent, so five rounds do."""
    at = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        at = stored(at.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "spelling")
        if not at.where("moved").take(1):
            return at.select("word", "root")


def spelling_forms(runs: DataFrame) -> DataFrame:
    """The words of ``runs`` with the more frequent word that each is a variant of.

    ``runs`` has one row per occurrence in ``word``; other columns and null
    words are ignored.  Counted are words of at least six letters and five
    occurrences.  Two are near if one inserted, deleted or replaced letter
    turns one into the other.

    Returns ``word``; ``form``, its most frequent near word (the first in
    code-point order of equally frequent ones) if that is at least five times
    as frequent, else null; ``root``, where following the forms ends, the word
    itself if it has none; ``n``; ``n_near``, the number of near words; and
    ``form_n``.  No words give no rows.
    """
    counted = runs.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= LEAST_COUNT), "spelling")
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                    F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    frequent = F.when(F.col("near_n") >= FORM_FACTOR * F.col("n"), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).select(F.inline(sides)).groupBy("word").agg(F.count("*").alias("n_near"), F.min(frequent).alias("best"))
    near = stored(near.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")), "spelling")
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of whole texts with the forms that they are variants of; see ``spelling_forms``."""
    return spelling_forms(word_runs(docs))
