"""Exact Jaccard self-join of documents on their word shingles.

The join is size-aware and treats frequent and rare shingles apart:

1. Documents with equal sets are one set from the start.
2. Shingles that are frequent in a bounded sample are known everywhere. All
   others go into an inverted index, which shows how many sets each one is in.
   Shingles of a single set can't be shared, so they are only counted.
3. Two sets that are similar enough share some of their rarest shingles. Small
   sets enumerate fixed-size subsets of these; large sets are looked up
   shingle by shingle. The size at which one way becomes dearer than the
   other follows from the number of keys and the length of the lists.
4. Sets that share a key form a cluster. Its overlaps are counted exactly by
   scanning the inverted lists of the cluster, in blocks of bounded size.

The result has one row per document, so copies are never paired up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.joins import broadcast_if_small
from leadtime.llm.components import connected_components
from leadtime.llm.hashing import mix, ngram_hashes, text_slices, word_hashes
from leadtime.llm.sampling import share_of
from leadtime.session import run_folder

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SAMPLE_DOCUMENTS = 20_000
# A shingle is frequent from this many sampled documents on.
FREQUENT = 20
PART_SHINGLES = 2_000_000
BLOCK_SETS = 384
SUBSET = 2
# A comparison within a block is a few multiplications; a key is written, shuffled and joined.
COMPARISON_PER_KEY = 0.001


def shingle_sets(texts: list[bytes | None], n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, and whose they are.

    A text with fewer than ``n`` words has its whole sequence as one shingle.
    """
    words, offsets = word_hashes(texts, lower=True)
    shingles, ends = ngram_hashes(words, offsets, n)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    lengths = np.diff(offsets)
    short = np.flatnonzero((lengths > 0) & (lengths < n))
    whole = [ngram_hashes(words[offsets[i] : offsets[i + 1]], np.array([0, lengths[i]]), int(lengths[i]))[0] for i in short]
    shingles, owner = np.concatenate([shingles, *whole]), np.concatenate([owner, short])
    order = np.argsort(shingles)
    order = order[np.argsort(owner[order], kind="stable")]
    shingles, owner = shingles[order], owner[order]
    first = np.ones(len(shingles), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[first], owner[first]


def needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap of a set of this size with any similar set."""
    return -(-size * percent // 100)


def _frequent_shingles(documents: DataFrame, sample: int) -> np.ndarray:
    """Sorted shingles found in at least ``FREQUENT`` documents of a sample of bounded size."""
    share = sample / max(1, documents.count())
    texts = documents.filter(share_of("doc_id", seed=9) < share).select(F.col("text").cast("binary").alias("text"))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_slices(texts):
                found, n = np.unique(shingle_sets(texts[part])[0], return_counts=True)
                yield pd.DataFrame({"shingle": found.view(np.int64), "n": n})

    found = texts.mapInPandas(spread, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(found.filter(F.col("n") >= FREQUENT).toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _by_part(parts: np.ndarray, sets: np.ndarray, shingles: np.ndarray, counts: np.ndarray | None = None) -> pd.DataFrame:
    """One row for each part, with its values as packed columns; ``sets`` as runs."""
    order = np.argsort(parts, kind="stable")
    parts, sets, shingles = parts[order], sets[order], shingles[order]
    cuts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]])) if len(parts) else [0]
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        runs = np.flatnonzero(np.concatenate([[True], sets[a + 1 : b] != sets[a : b - 1]]))
        row = {"part": parts[a], "sets": sets[a:b][runs].tobytes(), "runs": np.diff(np.append(runs, b - a)).astype(np.int32).tobytes()}
        row |= {"shingles": shingles[a:b].tobytes(), "counts": b"" if counts is None else counts[order[a:b]].astype(np.int32).tobytes()}
        rows.append(row)
    return pd.DataFrame(rows, columns=["part", "sets", "runs", "shingles", "counts"])


PACKED = "part int, sets binary, runs binary, shingles binary, counts binary"


def _unpack(packed: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sets, shingles and counts, one entry each, from rows of :func:`_by_part`."""
    join = lambda name, kind: np.frombuffer(b"".join(packed[name]), kind)
    return np.repeat(join("sets", np.int64), join("runs", np.int32)), join("shingles", np.uint64), join("counts", np.int32)


def _hashed_sets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, whose they are, and the size and hash of each text's whole set."""
    shingles, owner = shingle_sets(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    return shingles, owner, sizes, mix(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def _read_records(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id``, ``size``, ``set`` (a hash of the whole set, null without words) and frequent shingles."""
    known = documents.sparkSession.sparkContext.broadcast(frequent)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_slices(texts):
                shingles, owner, sizes, sets = _hashed_sets(texts[part])
                common = _is_in(shingles, known.value)
                shingles, ends = shingles[common], np.searchsorted(owner[common], np.arange(len(sizes) + 1))
                held = [shingles[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                record = pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(), "size": sizes})
                yield record.assign(set=pd.array(sets, "Int64"), frequent=held).assign(set=lambda x: x["set"].where(x["size"] > 0))

    # Ids pass through pandas as text: a null would turn whole numbers into floats.
    texts = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInPandas(read, "doc_id string, size long, set long, frequent binary")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _index(documents: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """The entries of the inverted index for all other shingles; each task enters equal sets once."""
    known = documents.sparkSession.sparkContext.broadcast(frequent)

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_slices(texts):
                shingles, owner, _, sets = _hashed_sets(texts[part])
                new = np.array([not (s in seen or seen.add(s)) for s in sets.tolist()], bool)
                pick = new[owner] & ~_is_in(shingles, known.value)
                yield _by_part((shingles[pick] % np.uint64(parts)).astype(np.int32), sets[owner[pick]], shingles[pick])

    return documents.select(F.col("text").cast("binary").alias("text")).mapInPandas(enter, PACKED)


def _shared_shingles(entries: DataFrame, parts: int) -> DataFrame:
    """The index entries of shingles in two sets or more, with the number of sets, by set."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        sets, shingles, _ = _unpack(group)
        order = np.argsort(shingles)
        sets, shingles = sets[order], shingles[order]
        more = np.zeros(len(shingles) + 1, bool)
        more[1:-1] = shingles[1:] == shingles[:-1]
        more = more[1:] | more[:-1]
        sets, shingles = sets[more], shingles[more]
        order = np.lexsort((sets, shingles))
        sets, shingles = sets[order], shingles[order]
        new = np.ones(len(sets), bool)  # tasks may each have met a copy of the same set
        new[1:] = (sets[1:] != sets[:-1]) | (shingles[1:] != shingles[:-1])
        sets, shingles = sets[new], shingles[new]
        _, at, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        pick = counts[at] > 1
        order = np.argsort(sets[pick], kind="stable")
        sets, shingles, counts = sets[pick][order], shingles[pick][order], counts[at][pick][order]
        return _by_part((sets % parts).astype(np.int32), sets, shingles, counts)

    return entries.groupBy("part").applyInPandas(count, PACKED)


def _candidates(shared: DataFrame, records: DataFrame, parts: int, percent: int) -> DataFrame:
    """Sets of which enough shingles are shared, with these and the rarest of them.

    ``prefix`` holds the shared ones among a set's rarest shingles, ``unshared``
    how many rarer ones no other set has. Two similar sets share at least k of
    their (size - least overlap + k) rarest shingles.
    """
    sets = records.filter("set IS NOT NULL").groupBy("set").agg(
        F.first("size").alias("size"), F.count("*").alias("copies"), F.first("frequent").alias("frequent")
    )
    sets = sets.withColumn("part", F.pmod("set", F.lit(parts)).cast("int"))

    def pick(index: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        owners, shingles, counts = _unpack(index)
        order = np.lexsort((shingles, counts, owners))
        owners, shingles = owners[order], shingles[order]
        a, b = (np.searchsorted(owners, sets["set"].to_numpy(np.int64), side) for side in ("left", "right"))
        rows = []
        for row, x, y in zip(sets.itertuples(), a, b):
            common = np.frombuffer(row.frequent, np.uint64)
            have, least = y - x + len(common), needed(row.size, percent)
            if have < least:
                continue
            own = np.concatenate([shingles[x:y], common])
            prefix = own[: max(0, row.size - least + SUBSET - (row.size - have))]
            rows.append((row.set, row.size, row.copies, row.size - have, prefix.view(np.int64), own.tobytes()))
        return pd.DataFrame(rows, columns=["set", "size", "copies", "unshared", "prefix", "shared"])

    columns = "set long, size long, copies long, unshared long, prefix array<long>, shared binary"
    return shared.groupBy("part").cogroup(sets.groupBy("part")).applyInPandas(pick, columns)


def choose_boundary(sizes: pd.DataFrame, percent: int) -> int:
    """The set size up to which enumerating subsets costs no more than scanning lists.

    ``sizes`` has, by ``size``, the number of sets ``n`` and the mean number
    ``listed`` of sets in the lists of their keys. A subset costs one key; a
    list costs its key and a cheap comparison with each other set in it.
    """
    total = best = boundary = 0
    for row in sizes.sort_values("size").itertuples():
        keys = row.size - needed(row.size, percent) + 1
        total += row.n * (keys * (keys + 1) / 2 - keys * (1 + COMPARISON_PER_KEY * row.listed))
        if total <= best:
            best, boundary = total, row.size
    return int(boundary)


def _keys(candidates: DataFrame, boundary: int, percent: int) -> DataFrame:
    """The keys by which similar sets meet: subsets of small sets, single shingles of large ones.

    Small sets that may resemble a large one have both kinds.
    """
    least_listed = needed(boundary + 1, percent)

    def enumerate_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                prefix = np.asarray(row.prefix, np.int64).view(np.uint64)
                keys = []
                if row.size <= boundary and len(prefix) >= SUBSET:
                    pairs = np.array(list(combinations(np.sort(prefix), SUBSET)), np.uint64)
                    keys.append(mix(mix(pairs[:, 0]) + pairs[:, 1]))
                if row.size >= least_listed:
                    keys.append(prefix[: max(0, row.size - needed(row.size, percent) + 1 - row.unshared)])
                if keys:
                    yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "set": row.set})

    return candidates.select("set", "size", "unshared", "prefix").mapInPandas(enumerate_keys, "key long, set long")


def overlaps(shared: list[bytes]) -> np.ndarray:
    """The number of common shingles of every two sets, by scanning their inverted lists."""
    lengths = [len(s) // 8 for s in shared]
    owner = np.repeat(np.arange(len(shared)), lengths)
    _, column, n = np.unique(np.frombuffer(b"".join(shared), np.uint64), return_inverse=True, return_counts=True)
    owner, column = owner[n[column] > 1], column[n[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(shared), len(shared)), np.float32)
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        lists = np.zeros((len(shared), 4096), np.float32)
        lists[owner[a:b], column[a:b] - at] = 1
        total += lists @ lists.T
    return total.astype(np.int64)


def _links(candidates: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """``a``, ``b`` and ``links``: for each set and block pair, a linked set and the linked documents.

    A cluster is split into blocks, and each two blocks meet in one group.
    Small clusters share groups.
    """
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    members = candidates.join(clusters, candidates["set"] == clusters["node"]).join(sizes, "root")
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    spread = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    bins = max(1, candidates.count() // BLOCK_SETS)
    spread = spread.withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(F.col("root")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in group.groupby("root"):
            if len(own) < 2:
                continue
            size, block, sets = own["size"].to_numpy(), own["block"].to_numpy(), own["set"].to_numpy()
            common = overlaps(own["shared"].tolist())
            similar = 100 * common >= percent * (size[:, None] + size[None, :] - common)
            np.fill_diagonal(similar, False)
            if own["low"].iloc[0] != own["high"].iloc[0]:  # pairs within a block meet in a group of their own
                similar &= block[:, None] != block[None, :]
            linked = np.flatnonzero(similar.any(axis=1))
            left, right = np.nonzero(np.triu(_spanning(similar)))
            count = similar @ own["copies"].to_numpy()
            out.append(pd.DataFrame({"a": sets[linked], "b": sets[linked], "links": count[linked]}))
            out.append(pd.DataFrame({"a": sets[left], "b": sets[right], "links": 0}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []})

    columns = ["root", "bin", "low", "high", "block", "set", "size", "copies", "shared"]
    return spread.select(columns).groupBy("bin", "low", "high").applyInPandas(compare, "a long, b long, links long")


def _spanning(similar: np.ndarray) -> np.ndarray:
    """A forest with the same components as a symmetric matrix of links."""
    forest, left = np.zeros_like(similar), np.ones(len(similar), bool)
    for start in range(len(similar)):
        if not left[start]:
            continue
        left[start], front = False, [start]
        while front:
            at = front.pop()
            found = np.flatnonzero(similar[at] & left)
            forest[at, found] = forest[found, at] = True
            left[found] = False
            front.extend(found.tolist())
    return forest


def join_similar(documents: DataFrame, percent: int = MIN_PERCENT, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``documents``.

    Two documents link when their distinct shingles overlap by at least
    ``percent`` of their union. ``component_id`` is the smallest id reachable by
    links, ``n_links`` the number of documents linked directly, copies
    included. Null or wordless texts have no shingles and link with nothing.
    Needs ``doc_id`` and ``text``; other columns are ignored.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "shingles")
    frequent = _frequent_shingles(documents, sample)
    letters = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(16, ceil(letters / 6 / PART_SHINGLES))  # about one shingle for every six bytes

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    records = written(_read_records(documents, frequent), "records")
    shared = _shared_shingles(_index(documents, frequent, parts), parts)
    candidates = written(_candidates(shared, records, parts, percent), "candidates")
    listed = candidates.select("size", F.explode("prefix").alias("key"))
    lengths = listed.groupBy("key").agg(F.count("*").alias("length"))
    sizes = listed.filter(F.col("size") <= 1000).join(lengths, "key").groupBy("size").agg(F.avg("length").alias("listed"))
    boundary = choose_boundary(sizes.join(candidates.groupBy("size").agg(F.count("*").alias("n")), "size").toPandas(), percent)
    keys = written(_keys(candidates, boundary, percent), "keys")
    firsts = keys.groupBy("key").agg(F.min("set").alias("b"), F.max("set").alias("_last")).filter("b != _last")
    clusters = connected_components(keys.join(firsts, "key").select(F.col("set").alias("a"), "b"))
    links = written(_links(candidates, clusters, percent), "links")
    groups = connected_components(links.select("a", "b"))
    return _per_document(records, groups, links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")))


def _per_document(records: DataFrame, groups: DataFrame, links: DataFrame) -> DataFrame:
    copies = records.filter("set IS NOT NULL").groupBy("set").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    sets = copies.join(groups, copies["set"] == groups["node"], "left").drop("node")
    sets = sets.join(links, sets["set"] == links["node"], "left").drop("node")
    sets = sets.withColumn("root", F.coalesce("root", "set"))
    smallest = sets.groupBy("root").agg(F.min("first").alias("component_id"))
    known = sets.join(smallest, "root").select("set", "copies", "links", "component_id")
    joined = records.select("doc_id", "size", "set").join(known, "set", "left")
    return joined.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
    )


def one_of_each_group(documents: DataFrame, joined: DataFrame) -> DataFrame:
    """``documents`` without those linked, directly or not, to one with a smaller id.

    An id names one document, so of wholly equal rows one stays. Rows without
    an id can't be told apart and all stay.
    """
    folder = run_folder(documents.sparkSession, "repeats")
    ids = joined.groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("component_id")).alias("linked"), F.count("*").alias("rows"))
    ids.filter("doc_id IS NOT NULL AND (linked OR rows > 1)").select("doc_id", "linked").write.parquet(folder)
    found = documents.sparkSession.read.parquet(folder).withColumnRenamed("doc_id", "_id")
    only = lambda ids, how: documents.join(broadcast_if_small(ids), documents["doc_id"] == ids["_id"], how)
    kept, twice = only(found.select("_id"), "left_anti"), found.filter("NOT linked").select("_id")
    return kept if twice.isEmpty() else kept.union(only(twice, "left_semi").distinct())
