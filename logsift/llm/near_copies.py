"""Near copies: documents whose sets of word n-grams have a Jaccard similarity of `SIMILAR` percent.

The join is exact. Two similar sets of about n elements differ in a tenth of them at most, so
they share a signature among the first elements of a common order (a prefix). Elements are
ordered by class, rare before frequent, and within a class by hash:

* a rare element is a signature by itself;
* frequent elements would bring unrelated documents together, so pairs of them are indexed, and
  the prefix is extended until the differences allowed cannot break all pairs.

Sets that share a signature are compared by small sketches first: elements are dealt into buckets,
one bit says whether a bucket holds an odd number, and sets differ in at least as many elements as
bits. This rules out nearly all dissimilar pairs without doubt; n-grams decide on the rest. Only groups
matter in the end, so a first round checks the most promising partners of each set, a second one the
nearest sets of different groups, and a last one whatever could still join two groups.
Equal sets count as one throughout. Long lists of sets, and the many partners of one set, are dealt
into blocks, so that no task holds more than a few blocks.

Frequencies come from an array of counters that all n-grams of all documents are hashed into; a
wrong class costs time, never a link.

Defined results: a null or empty text has an empty set and no links; a text with fewer words than
an n-gram has one element; repeated rows each keep their row; rows that share an id, or have none,
are compared by their own texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.work import settle

WORDS, SIMILAR = 3, 90
# Counters for frequencies, and the parts in which tasks send them: 4 MB in 256 parts
COUNTERS, PARTS = 1 << 20, 256
# A counter is frequent when it exceeds the mean by this many standard deviations and elements
DEVIATIONS, FREQUENT_LEAST = 6, 20
# Bits of the smallest and largest sketch; in between a set has a half to one per element
LEAST_BITS, MOST_BITS = 64, 1 << 15
# Pairs compared at once
PAIRS = 100_000
# Bytes of sketches compared at once, and signatures gathered before they are handed on
SKETCH_BYTES, SIGNATURES_HELD = 1 << 20, 100_000
# Frequent elements are dealt into one group for this many elements of a set, pairs stay in a group
GROUP_ELEMENTS = 32
# First round: partners tried along each of a few orders of a list, and kept per set
ORDERS, REACH, PARTNERS = 3, 12, 2
# Sets of a list, and texts compared in one place, that form a block
LIST_SETS, PARTNER_TEXTS = 4096, 1000
# Up to this many sets whose texts are wanted (32 bytes each) go to every task, so that no other text is moved
SENT_SETS = 1_000_000

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _C
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a text; words end at ASCII white space."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    if len(parts) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(parts))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    count = len(parts) - words + 1
    rolled = hashed[:count].copy()
    for i in range(1, words):
        rolled = _mix(rolled * _A + _B) + hashed[i : i + count]
    return np.unique(_mix(rolled))


def set_id(elements: np.ndarray) -> int:
    """Signed 64-bit name of a set, equal for equal sets."""
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63)


def sketch(elements: np.ndarray) -> bytes:
    """Least elements under ORDERS - 1 hash functions (4 bytes each), which similar sets mostly share, then the
    parities of the buckets."""
    least = [_mix(elements * _A + np.uint64(order)).min() >> np.uint64(32) for order in range(1, ORDERS)] if len(elements) else [0] * (ORDERS - 1)
    bits = min(max((1 << len(elements).bit_length()) >> 1, LEAST_BITS), MOST_BITS)
    odd = np.bincount((elements >> np.uint64(49)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.array(least, np.uint32).tobytes() + np.packbits(odd.astype(np.uint8)).tobytes()


def _parities(sketches: list[bytes], width: int) -> np.ndarray:
    """The parities of `sketches`, as rows of `width` 64-bit words; longer ones are folded."""
    out = np.empty((len(sketches), width), np.uint64)
    for row, data in enumerate(sketches):
        words = np.frombuffer(data, np.uint8, offset=4 * (ORDERS - 1)).view(np.uint64)
        out[row] = words if len(words) == width else np.bitwise_xor.reduce(words.reshape(-1, width), axis=0)
    return out


def differences(sketches: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Least numbers of elements in which the sets i and j can differ, by their `sketches`."""
    widths = np.fromiter(map(len, sketches), np.int64, len(sketches)) - 4 * (ORDERS - 1) >> 3
    shared, out = np.minimum(widths[i], widths[j]), np.zeros(len(i), np.int64)
    for width in np.unique(shared).tolist():
        pairs = np.flatnonzero(shared == width)
        step = max(SKETCH_BYTES // (8 * width), 1)
        for at in range(0, len(pairs), step):
            block = pairs[at : at + step]
            used, place = np.unique(np.concatenate([i[block], j[block]]), return_inverse=True)
            rows = _parities(sketches[used].tolist(), width)
            changed = rows[place[: len(block)]] ^ rows[place[len(block) :]]
            out[block] = np.bitwise_count(changed).sum(axis=1, dtype=np.int64)
    return out


def are_similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILAR) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared) and shared > 0


def _group_counts(size: int, percent: int) -> set[int]:
    """Numbers of groups to deal frequent elements into: that of this size and, for larger
    partners, that of the largest size which can still be similar."""
    return {1 << max(size_ // GROUP_ELEMENTS, 1).bit_length() - 1 for size_ in (size, size * 100 // percent)}


def signatures(elements: np.ndarray, frequent: np.ndarray, percent: int = SIMILAR) -> np.ndarray:
    """Signatures of a set (sorted hashes), given which elements are frequent."""
    size = len(elements)
    needed = size - -(-size * percent // 100) + 1  # one more than a similar set can lack
    if needed == 1 and size * 100 // percent == size:
        return elements[:0]  # only an equal set is similar
    rare = elements[~frequent]
    if len(rare) >= needed:
        return rare[:needed]
    found, common = [rare], elements[frequent]
    for groups in _group_counts(size, percent):
        group = common >> np.uint64(20) & np.uint64(groups - 1)
        # a group of b elements is broken by b - 1 missing ones, so its first element adds nothing
        _, first = np.unique(group, return_index=True)
        adds = np.ones(len(common), np.int64)
        adds[first] = 0
        end = int(np.searchsorted(np.cumsum(adds), needed - len(rare))) + 1
        taken, group = common[:end], group[:end]
        order = np.argsort(group, kind="stable")
        taken, group = taken[order], group[order]
        for apart in range(1, len(taken)):
            same = group[apart:] == group[:-apart]
            if not same.any():
                break
            pairs = taken[apart:][same] * _A + _mix(taken[:-apart][same])
            found.append(_mix(pairs + np.uint64(groups)))
    return np.concatenate(found)


def measure_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document its text's hash and its set's name, size and sketch; also the task's frequency counters, as
    rows without a document whose `part` is set."""

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            rows, slots = [], []
            for doc_id, text, text_hash in zip(batch["doc_id"], batch["text"], batch["text_hash"], strict=True):
                elements = shingles(text, words)
                slots.append((elements & np.uint64(COUNTERS - 1)).astype(np.int32))
                if len(slots) == 1000:
                    counts += np.bincount(np.concatenate(slots), minlength=COUNTERS).astype(np.uint32)
                    slots = []
                rows.append((doc_id, text_hash, set_id(elements), len(elements), sketch(elements), -1))
            if slots:
                counts += np.bincount(np.concatenate(slots), minlength=COUNTERS).astype(np.uint32)
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "set_id", "size", "data", "part"])
        parts = counts.reshape(PARTS, -1)
        used = np.flatnonzero(parts.any(axis=1))
        yield pd.DataFrame(
            {"doc_id": None, "text_hash": None, "set_id": None, "size": None, "data": [parts[p].tobytes() for p in used], "part": used}
        ).astype({"doc_id": "Int64", "text_hash": "Int64", "set_id": "Int64", "size": "Int32"})

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInPandas(measure, "doc_id bigint, text_hash bigint, set_id bigint, size int, data binary, part int")


def frequent_counters(measured: DataFrame) -> np.ndarray:
    """Which of the COUNTERS stand for frequent elements."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(d, np.uint32).astype(np.uint64) for d in rows["data"])
        return pd.DataFrame({"part": rows["part"][:1], "data": [total.tobytes()]})

    total = np.zeros((PARTS, COUNTERS // PARTS), np.uint64)
    added = measured.where("part >= 0").select("part", "data").groupBy("part").applyInPandas(add, "part int, data binary")
    for row in added.collect():  # 8 MB, whatever the input
        total[row["part"]] = np.frombuffer(row["data"], np.uint64)
    return total.ravel() > total.mean() + DEVIATIONS * np.sqrt(total.mean()) + FREQUENT_LEAST


def candidate_lists(docs: DataFrame, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """(list_id, set_id): sets that share a signature. Signatures shared by the same sets give one list.
    Lists of more than LIST_SETS sets have odd ids, the others even ones."""
    most = LIST_SETS
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        often, seen = np.unpackbits(shared.value).astype(bool), set()
        for batch in batches:
            names, found, held = [], [], 0
            for text in batch["text"]:
                elements = shingles(text, words)
                name = set_id(elements)
                if name not in seen:
                    seen.add(name)
                    found.append(signatures(elements, often[(elements & np.uint64(COUNTERS - 1)).astype(np.int64)], percent))
                    names.append(np.full(len(found[-1]), name, np.int64))
                    held += len(found[-1])
                if held >= SIGNATURES_HELD:
                    yield pd.DataFrame({"signature": np.concatenate(found).view(np.int64), "set_id": np.concatenate(names)})
                    names, found, held = [], [], 0
            if found:
                yield pd.DataFrame({"signature": np.concatenate(found).view(np.int64), "set_id": np.concatenate(names)})

    def gather(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lists of two or more sets, from rows sorted by signature and set."""
        known, rest = set(), np.empty((0, 2), np.int64)
        for batch in _with_end(batches):
            rows = rest if batch is None else np.concatenate([rest, batch.to_numpy(np.int64)])
            if not len(rows):
                continue
            # the last signature may go on in the next batch
            whole = len(rows) if batch is None else int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            rest, rows = rows[whole:], rows[:whole]
            if not len(rows):
                continue
            rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])]
            starts = np.flatnonzero(np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]]))
            sizes = np.diff(np.append(starts, len(rows)))
            lists, members = [], []
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
                sets = rows[start : start + size, 1]
                name = (xxhash.xxh3_64_intdigest(sets.tobytes()) - (1 << 63)) & ~1 | (size > most)
                if name not in known:
                    known.add(name)
                    lists.append(np.full(size, name))
                    members.append(sets)
            if lists:
                yield pd.DataFrame({"list_id": np.concatenate(lists), "set_id": np.concatenate(members)})

    signed = docs.select("text").mapInPandas(sign, "signature bigint, set_id bigint")
    ordered = signed.repartition("signature").sortWithinPartitions("signature", "set_id")
    return ordered.mapInPandas(gather, "list_id bigint, set_id bigint").distinct()


def _with_end(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _promising(roots: np.ndarray, sizes: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of near neighbours along a few orders of a list: by size, and by each column of `least`,
    then size. All pairs of a short list."""
    count = len(sizes)
    if count <= REACH:
        yield _corners(count)
        return
    for order in range(ORDERS):
        along = np.lexsort((sizes, least[:, order - 1])) if order else np.argsort(sizes, kind="stable")
        for step in range(1, REACH + 1):
            yield along[:-step], along[step:]


def _across(roots: np.ndarray, sizes: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i, j) of a list whose sets are in different groups so far."""
    if len(roots) <= REACH:
        i, j = _corners(len(roots))
        apart = roots[i] != roots[j]
        yield i[apart], j[apart]
        return
    _, group, counts = np.unique(roots, return_inverse=True, return_counts=True)
    # sets of the largest group are met by all others, and never compare among themselves
    main = group == np.argmax(counts)
    places = np.arange(len(roots))
    for i in np.flatnonzero(~main):
        j = np.flatnonzero(main | ((group != group[i]) & (places > i)))
        yield np.full(len(j), i), j


@cache
def _corners(count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(count, 1)


def propose_pairs(lists: DataFrame, percent: int, across: bool, nearest: bool = False) -> DataFrame:
    """(list_id, a, b, apart) for `lists` (list_id, set_id, size, sketch, root), a < b: pairs of
    sets whose sketches allow them to be similar. `across` asks for all pairs between groups, or,
    with `nearest`, for at least one of each two groups that have any in a list.
    Otherwise the most promising ones are given, and a row without a pair for each list too long
    to have been compared in full."""
    pairs_of = _across if across else _promising

    def possible(names, sets, sizes, roots, sketches, pairs: list) -> pd.DataFrame:
        i, j = (np.concatenate(side) for side in zip(*pairs, strict=True))
        # |x - y| + |y - x| <= (100 - s) / (100 + s) * (|x| + |y|) for a similarity of s percent
        most = (100 - percent) * (sizes[i] + sizes[j]) // (100 + percent)
        near = np.abs(sizes[i] - sizes[j]) <= most
        i, j, most = i[near], j[near], most[near]
        apart = differences(sketches, i, j)
        near = apart <= most
        i, j, apart = i[near], j[near], apart[near]
        found = pd.DataFrame({"list_id": names[i], "a": np.minimum(sets[i], sets[j]), "b": np.maximum(sets[i], sets[j]), "apart": apart})
        if not across:
            return found.sort_values(["apart", "b"]).groupby(["list_id", "a"]).head(PARTNERS)
        if nearest:
            found = found.assign(one=np.minimum(roots[i], roots[j]), other=np.maximum(roots[i], roots[j]))
            found = found.sort_values(["apart", "a", "b"]).drop_duplicates(["one", "other"]).drop(columns=["one", "other"])
        return found.drop_duplicates(["a", "b"])

    def propose(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _with_end(batches):
            rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            names = rows["list_id"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])).tolist()
            ends = [*starts[1:], len(rows)]
            if batch is not None:  # the last list may go on in the next batch
                rest = rows.iloc[starts.pop() :].reset_index(drop=True)
                ends.pop()
            sets, sizes, roots = (rows[c].to_numpy(np.int64) for c in ("set_id", "size", "root"))
            sketches = rows["sketch"].to_numpy()
            least = np.frombuffer(b"".join(s[: 4 * (ORDERS - 1)] for s in sketches), np.uint32).reshape(len(rows), -1)
            pairs, held = [], 0
            if not across:
                long = names[[s for s, e in zip(starts, ends, strict=True) if e - s > REACH]]
                yield pd.DataFrame({"list_id": long, "a": None, "b": None, "apart": None}).astype(dict.fromkeys(["a", "b", "apart"], "Int64"))
            for start, end in zip(starts, ends, strict=True):
                for i, j in pairs_of(roots[start:end], sizes[start:end], least[start:end]):
                    pairs.append((i + start, j + start))
                    held += len(i)
                    if held >= PAIRS:
                        yield possible(names, sets, sizes, roots, sketches, pairs)
                        pairs, held = [], 0
            if pairs:
                yield possible(names, sets, sizes, roots, sketches, pairs)

    ordered = lists.repartition("list_id").sortWithinPartitions("list_id")
    columns = ordered.select("list_id", "set_id", "size", "sketch", "root")
    return columns.mapInPandas(propose, "list_id bigint, a bigint, b bigint, apart bigint")


def promising_blocks(long: DataFrame) -> DataFrame:
    """Long lists dealt into blocks, as lists of their own. Each set is in two blocks dealt by
    different hashes, so that the links found within blocks connect the blocks as well."""
    counts = settle(long.groupBy("list_id").agg(F.ceil(F.count("*") / LIST_SETS).alias("blocks")), "long-list-blocks")
    places = [F.struct(F.lit(n).alias("deal"), F.pmod(F.xxhash64("set_id", F.lit(n)), "blocks").alias("block")) for n in (1, 2)]
    dealt = long.join(counts, "list_id").withColumn("place", F.explode(F.array(*places)))
    return dealt.withColumn("list_id", F.xxhash64("list_id", "place.deal", "place.block")).select(long.columns)


def open_blocks(long: DataFrame) -> DataFrame:
    """Long lists with the `root` of each set as pairs of blocks, as lists of their own, in which all
    sets of different groups meet. Sets of a list's largest group need not meet each other."""
    long = settle(long, "long-lists")
    groups = long.groupBy("list_id", "root").agg(F.count("*").alias("sets"))
    # blocks of the sets outside of the largest group come first
    counts = groups.groupBy("list_id").agg(
        F.max_by("root", F.struct("sets", "root")).alias("largest"),
        F.ceil((F.sum("sets") - F.max("sets")) / LIST_SETS).alias("outer"),
        F.ceil(F.max("sets") / LIST_SETS).alias("inner"),
    )
    dealt = long.join(settle(counts.where("outer > 0"), "open-list-blocks"), "list_id")
    outside, at = F.col("root") != F.col("largest"), F.xxhash64("set_id")
    block = F.when(outside, F.pmod(at, "outer")).otherwise(F.col("outer") + F.pmod(at, "inner"))
    others = F.sequence(F.lit(0).cast("bigint"), F.when(outside, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1)
    pairs = dealt.withColumn("block", block).withColumn("other", F.explode(others)).where("block <> other")
    name = F.xxhash64("list_id", F.least("block", "other"), F.greatest("block", "other"))
    return pairs.withColumn("list_id", name).select(long.columns)


def meeting_places(pairs: DataFrame) -> DataFrame:
    """(place, a, b): where the texts of `pairs` (a, b) are compared. Sets that chains of pairs connect meet in
    one place, so that each text is sent once. Where they are more than PARTNER_TEXTS, each `a` has its own places."""
    roots = settle(connected_components(pairs.toDF("u", "v")), "pair-roots")
    small = roots.groupBy("root").agg(F.count("*").alias("others")).where(F.col("others") < PARTNER_TEXTS)
    rooted = pairs.join(roots.withColumnRenamed("node", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    rooted = rooted.join(small, "root", "left")
    parts = rooted.where("others is null").groupBy("a").agg(F.ceil(F.count("*") / PARTNER_TEXTS).alias("parts"))
    own = F.xxhash64("a", F.pmod(F.xxhash64("b"), F.col("parts")))
    return rooted.join(parts, "a", "left").select(F.when(F.isnull("others"), own).otherwise(F.xxhash64("root")).alias("place"), "a", "b")


def confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The `pairs` (a, b) of sets that are similar, by their n-grams."""
    met = settle(meeting_places(pairs), "compared-pairs")
    wanted = met.select("place", F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id")
    wanted = settle(wanted.select("place", "set_id", F.col("doc_id").alias("id"), "text_hash"), "compared-sets")
    # an id may be missing or stand for several texts
    if wanted.count() <= SENT_SETS:
        wanted = F.broadcast(wanted)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash"))
    # rows that repeat both id and text leave one; dealt by place first, texts need not move again
    texts = docs.select("doc_id", "text").join(wanted, same).select("place", "set_id", "text")
    texts = texts.repartition("place").dropDuplicates(["place", "set_id"])

    def compare(asked: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        known = {name: shingles(text, words) for name, text in zip(texts["set_id"], texts["text"], strict=True)}
        good = [are_similar(known[a], known[b], percent) for a, b in zip(asked["a"], asked["b"], strict=True)]
        return asked.loc[good, ["a", "b"]].set_axis(["u", "v"], axis=1)

    return met.groupBy("place").cogroup(texts.groupBy("place")).applyInPandas(compare, "u bigint, v bigint")


def near_copy_groups(docs: DataFrame, words: int = WORDS, percent: int = SIMILAR) -> DataFrame:
    """`doc_id, n_shingles, component_id` for each row of `docs` (doc_id, text): the smallest doc_id
    that a chain of similar documents leads to."""
    measured = settle(measure_sets(docs, words), "shingle-sets")
    rows = measured.where("part = -1").select("doc_id", "text_hash", "set_id", "size", F.col("data").alias("sketch"))
    sets = rows.where("size > 0").groupBy("set_id").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("row"),
        F.first("size").alias("size"),
        F.first("sketch").alias("sketch"),
    )
    sets = settle(sets.select("set_id", "row.doc_id", "row.text_hash", "size", "sketch"), "distinct-sets")
    lists = candidate_lists(docs, frequent_counters(measured), words, percent)
    # an empty set has no signature, so every set of a list is in `sets`; sketches join only those to be compared
    lists = settle(lists, "candidate-lists")
    sketches = sets.select("set_id", "size", "sketch")
    short, long = lists.where("list_id % 2 = 0"), lists.where("list_id % 2 <> 0")

    tried_lists = short.unionByName(promising_blocks(long)).withColumn("root", F.col("set_id")).join(sketches, "set_id")
    proposed = settle(propose_pairs(tried_lists, percent, across=False), "proposed-pairs")
    pairs = proposed.where("a is not null").select("a", "b", "apart").distinct()
    rank = F.row_number().over(Window.partitionBy("a").orderBy("apart", "b"))
    tried = settle(pairs.withColumn("rank", rank).where(F.col("rank") <= PARTNERS).select("a", "b"), "promising-pairs")
    names = sets.select("set_id", "doc_id", "text_hash")
    links = settle(confirmed(tried, docs, names, words, percent), "links")
    # short lists compared in full without a possible pair are done
    short = settle(short.join(proposed.select("list_id").distinct(), "list_id", "left_semi"), "open-lists")

    for nearest in (True, False):
        roots = settle(connected_components(links).withColumnRenamed("node", "set_id"), "roots")
        grouped, grouped_long = (
            part.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")) for part in (short, long)
        )
        several = grouped.groupBy("list_id").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first <> last")
        grouped = grouped.join(several.select("list_id"), "list_id", "left_semi").unionByName(open_blocks(grouped_long))
        grouped = settle(grouped, "open-sets").join(sketches, "set_id")
        left = propose_pairs(grouped, percent, across=True, nearest=nearest).select("a", "b").distinct()
        left = settle(left.join(tried, ["a", "b"], "left_anti"), "open-pairs")
        links = settle(links.union(confirmed(left, docs, names, words, percent)), "links")
        tried = tried.union(left)
    roots = connected_components(links).withColumnRenamed("node", "set_id")

    named = sets.select("set_id", "doc_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(least, "root").select("set_id", "component_id")
    return rows.join(groups, "set_id", "left").select(
        "doc_id",
        F.col("size").cast("bigint").alias("n_shingles"),
        # an empty set is linked with nothing
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
