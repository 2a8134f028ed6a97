"""Near-duplicate detection: an inverted join over MinHash coordinates, confirmed on full shingle sets.

1. Every document is reduced to its number of distinct word shingles, a fingerprint of that set and a
   MinHash signature. Documents with equal sets become one representative.
2. A representative is posted under its (coordinate, value) pairs. Two signatures that agree in at
   least ``match`` of K coordinates must share one of their K - match + 1 rarest pairs, so only that
   prefix is posted and common passages are skipped. Inside each posting list collisions are counted
   with array operations; a list yields a spanning forest of the pairs above the threshold, never the
   pairs themselves.
3. The forests join into families. Full shingle sets travel once to their family, where every pair is
   compared exactly; again only a spanning forest of the true links leaves the task.

Posting lists and families beyond a task's bound are split into blocks, and every two blocks meet in
a task of their own, so large groups of near copies need no cap and no unbounded task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm.components import connected_components
from hoopline.llm.exact_dedup import without_rows
from hoopline.llm.staging import stored

COORDINATES = 16
#: Signatures, and shingles, that one block may hold (two blocks meet in a task).
BLOCK_SIGNATURES, BLOCK_SHINGLES = 4096, 2_000_000
#: Words whose hashes a worker remembers.
REMEMBERED = 500_000

#: Odd multipliers that mix the hashes of neighbouring words and spread shingles over coordinates.
_PLACES = np.random.default_rng(11).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_SPREAD = np.random.default_rng(12).integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembering the first ``REMEMBERED`` of them."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words in a text.

    Words are parted by ASCII white space, A-Z count as a-z. A shorter text is one shingle of all its
    words; a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(each))
    last = len(each) - width + 1
    mixed = np.full(last, width, np.uint64)
    for k in range(width):
        mixed += each[k : k + last] * _PLACES[k % len(_PLACES)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a non-empty set: for each coordinate its least value, as 32 bits."""
    least = np.empty(COORDINATES, np.int32)
    for k in range(COORDINATES):
        spread = shingles * _SPREAD[k]
        spread ^= spread >> np.uint64(32)
        low = (spread * _SPREAD[k - 1]).min()
        least[k] = np.uint32(low >> np.uint64(16) & np.uint64(0xFFFFFFFF)).astype(np.int32)
    return least


def fingerprint(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def text_hash(text: Column) -> Column:
    """Tells apart the texts that share a doc_id."""
    return F.xxhash64(text.cast("string"))


def match_threshold(similarity: float, missed: float = 2e-5) -> int:
    """The most coordinates that may be asked to agree while a pair at ``similarity`` is missed with a
    chance of ``missed`` at most."""
    chance, agreed = 0.0, -1
    while chance <= missed:
        agreed += 1
        chance += comb(COORDINATES, agreed) * similarity**agreed * (1 - similarity) ** (COORDINATES - agreed)
    return max(agreed, 1)


def summaries(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, and n_shingles, fingerprint and signature of each document's shingle set."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, signs = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words, hashes)
                sizes.append(len(shingles))
                prints.append(fingerprint(shingles) if len(shingles) else None)
                signs.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(signs, pa.list_(pa.int32()))],
                ["doc_id", "text_hash", "n_shingles", "fingerprint", "signature"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), text_hash(F.col("text")).alias("text_hash"))
    return rows.mapInArrow(summarise, "doc_id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, signature array<int>")


def in_blocks(members: DataFrame, group: list[str], node: str, blocks: Column) -> DataFrame:
    """Deal each group's rows to ``blocks`` blocks and copy them to every pair of blocks: rows of any
    two members meet under one (group, low, high)."""
    own = F.pmod(F.xxhash64(node), F.col("_blocks"))
    members = members.withColumn("_blocks", blocks).withColumn("_own", own)
    others = members.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    return others.select(
        *group, *[c for c in members.columns if c not in [*group, "_blocks", "_own"]],
        F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"),
    )


def forest(n: int, linked_to: callable) -> Iterator[tuple[int, int]]:
    """Spanning forest of an implicit graph on 0..n-1: ``linked_to(i, rest)`` tells which of ``rest`` are linked to i."""
    rest = np.arange(n)
    while len(rest):
        frontier, rest = [int(rest[0])], rest[1:]
        while frontier and len(rest):
            i = frontier.pop()
            hit = linked_to(i, rest)
            for j in rest[hit].tolist():
                yield i, j
                frontier.append(j)
            rest = rest[~hit]


def candidate_links(reps: DataFrame, match: int) -> DataFrame:
    """a, b: links whose components hold every pair of representatives that agree in ``match`` coordinates."""
    posted = reps.select("doc_id", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("coordinate", "value").agg(F.count("*").alias("size")).where("size > 1")
    mine = Window.partitionBy("doc_id")
    rare_first = mine.orderBy("size", "coordinate")
    prefix = COORDINATES - match + 1
    hits = posted.join(shared, ["coordinate", "value"]).select(
        "*", F.count("*").over(mine).alias("held"), F.row_number().over(rare_first).alias("place")
    )
    # pairs that only this document has come first in its order and use up their part of the prefix
    hits = hits.where(F.col("place") + COORDINATES - F.col("held") <= prefix)
    hits = hits.drop("held", "place").join(reps.select("doc_id", "signature"), "doc_id")
    key = ["coordinate", "value"]
    lists = in_blocks(hits, key, "doc_id", F.ceil(F.col("size") / BLOCK_SIGNATURES))
    lists = lists.groupBy(*key, "low", "high").agg(F.collect_list(F.struct("doc_id", "signature")).alias("posts"))

    def count_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for posts in batch["posts"]:
                names, signs = posts.values.flatten()
                signs = np.asarray(signs.flatten()).reshape(-1, COORDINATES)
                agree = lambda i, rest: (signs[rest] == signs[i]).sum(1) >= match
                links.update((names[i].as_py(), names[j].as_py()) for i, j in forest(len(names), agree))
            yield link_batch(links)

    return lists.where(F.size("posts") > 1).select("posts").mapInArrow(count_collisions, "a bigint, b bigint").distinct()


def link_batch(links: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def exact_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """a, b: links whose components are those of all pairs in a family with 100 * |A and B| >= percent * |A or B|."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t.as_py(), words, hashes) for t in batch["text"]]
            # another text may bear the same doc_id
            own = pa.array([fingerprint(s) == f.as_py() for s, f in zip(sets, batch["fingerprint"])], pa.bool_())
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["family"], batch["blocks"], batch["node"], packed], ["family", "blocks", "doc_id", "shingles"]).filter(own)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    texts = texts.join(families.hint("merge"), "doc_id")  # families grow with the documents
    sets = texts.select("family", "blocks", "node", "fingerprint", "text").mapInArrow(
        full_sets, "family bigint, blocks bigint, doc_id bigint, shingles binary"
    )
    dealt = in_blocks(sets, ["family"], "doc_id", F.col("blocks")).groupBy("family", "low", "high")
    dealt = dealt.agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                names, packed = members.values.flatten()
                sets = [np.frombuffer(s.as_py(), np.uint64) for s in packed]
                sizes = np.array([len(s) for s in sets])
                ends = np.concatenate([[0], np.cumsum(sizes)])
                _, places = np.unique(np.concatenate(sets), return_inverse=True)
                mine = np.zeros(len(places), bool)

                def similar(i: int, rest: np.ndarray) -> np.ndarray:
                    near = 100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest])
                    some = rest[near]
                    if len(some):
                        own = places[ends[i] : ends[i + 1]]
                        mine[own] = True
                        if 8 * len(some) > len(sets):  # one pass over the family is cheaper than many small ones
                            common = np.add.reduceat(mine[places], ends[:-1], dtype=np.int64)[some]
                        else:
                            common = np.array([np.count_nonzero(mine[places[ends[j] : ends[j + 1]]]) for j in some])
                        mine[own] = False
                        near[near] = 100 * common >= percent * (sizes[i] + sizes[some] - common)
                    return near

                yield link_batch({(names[i].as_py(), names[j].as_py()) for i, j in forest(len(names), similar)})

    return dealt.where(F.size("members") > 1).select("members").mapInArrow(compare, "a bigint, b bigint").distinct()


def judged(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The columns of ``near_copies`` and text_hash.

    Each set of shingles is a node, named by its smallest doc_id. Where several sets have the same one,
    all but the first are named by a high number drawn from their fingerprint.
    """
    known = stored(summaries(docs, words), "signatures")
    sets = known.where("fingerprint is not null and doc_id is not null").groupBy("fingerprint")
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    reps = sets.agg(first, F.max("n_shingles").alias("n_shingles"), F.max("signature").alias("signature"))
    reps = reps.select("first.*", "fingerprint", "n_shingles", "signature")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("fingerprint"))
    high = F.shiftrightunsigned(F.xxhash64("fingerprint"), 2).bitwiseOR(F.lit(1 << 62))
    reps = stored(reps.withColumn("node", F.when(place == 1, F.col("doc_id")).otherwise(high)), "representatives")
    near = connected_components(candidate_links(reps.select(F.col("node").alias("doc_id"), "signature"), match_threshold(percent / 100)))
    near = near.select("node", F.col("root").alias("family")).join(reps.select("node", "doc_id", "fingerprint", "n_shingles"), "node")
    blocks = near.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    families = stored(near.drop("n_shingles").join(blocks, "family"), "families")
    linked = connected_components(exact_links(docs, families, words, percent)).withColumnRenamed("node", "linked")
    root = F.coalesce("root", "node")
    stays = F.when(root == F.col("node"), F.struct("doc_id", "text_hash")).alias("stays")
    roots = reps.join(linked, F.col("node") == F.col("linked"), "left").select("fingerprint", root.alias("root"), stays)
    alone = F.col("doc_id").isNull() | F.col("root").isNull()
    return known.join(roots, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"),
        (alone | F.struct("doc_id", "text_hash").eqNullSafe(F.col("stays"))).alias("kept"), "text_hash",
    )


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; component_id is the smallest doc_id reachable over links, and that
    document is kept. A pair exactly at the threshold is overlooked with a chance of 2e-5, a closer one
    with less. Texts that are null or have no words are linked with nothing. Rows that repeat a doc_id
    with one text share their verdict. Different texts under one doc_id are judged each for itself, and
    component_id may then be a number above 2**62 that is no doc_id. A document without a doc_id links to
    nothing and is kept. An empty table gives no rows; columns other than doc_id and text are ignored.
    """
    return judged(docs, words, percent).drop("text_hash")


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all its columns, and of rows that repeat both
    doc_id and text one; see ``near_copies``."""
    return without_rows(docs, judged(docs, words, percent).where("not kept"), "text_hash", text_hash(F.col("text")))
