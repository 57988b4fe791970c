"""Near duplicates: an exact Jaccard join of documents by their word shingles.

Two sets that are at least three quarters alike differ in few shingles, at most a
seventh of their sizes together. The universe of shingles is hashed into more than
half as many segments, so at least one segment differs in one shingle or none: its
signature, or that with one shingle removed on either side, finds the pair. How many
segments there are depends on the size, so sets are handled in bands of sizes, and a
set looks for partners in its own band and in those of somewhat larger sets.

Some signatures are common, such as that of an empty segment or of a passage that
many documents share. There are some segments to spare, and each set leaves out
those that cost most: nearly empty ones, then those whose signatures occur often,
then the smallest. All candidates are verified by their whole sets.

Three exact steps keep the work small. Shingles are first counted over the corpus:
a document most of whose shingles stand nowhere else has no partner and drops
out. In a group of thousands of alike texts not all pairs are made: texts are
first compared with one of their group, that with the fewest shingles of its own,
and after that only with texts that are not yet known to be connected. And texts
that share a long passage, but are not alike, meet by signatures only: those still
apart are paired by the rarest shingles that they share, which such texts lack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.batches import bounded, raw_bytes
from funnelscope.llm.components import components
from funnelscope.llm.shared import keep

#: Words of a shingle.
SHINGLE = 5
#: Sizes of a band grow by this factor.
BAND = 1.155
#: One segment in so many is there to be left out.
SPARE = 3
#: Sets that share a rare shingle meet by size, in so many steps for each factor of e.
SIZE_STEPS = 20
#: Signatures are counted in so many bins to tell common ones.
BINS = 1 << 18
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    x = (x ^ (x >> np.uint64(29))) * _ODD[4]
    return x ^ (x >> np.uint64(32))


def shingles(raw: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text, A to Z in lower case; fewer words than a shingle are one."""
    words = raw.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE:
        return _mix((hashes * _ODD[: len(words)]).sum(keepdims=True) + np.uint64(len(words))) if words else hashes
    last = len(words) - SHINGLE + 1
    return np.unique(_mix(sum(hashes[k : k + last] * _ODD[k] for k in range(SHINGLE))))


def count_shared(docs: DataFrame, parts: int) -> DataFrame:
    """For every row its id, ``text_key``, ``size`` (distinct shingles), ``node`` (a hash of the set) and ``shared``: how many of its shingles stand in another row as well.

    Hashes travel packed, a few thousand of one part of the universe in a row.
    ``docs`` has columns ``id``, ``text_key`` and ``text``.
    """
    kind = docs.schema["id"].dataType.simpleString()
    rows = f"ids array<{kind}>, keys array<bigint>, sizes array<int>, nodes array<bigint>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in enumerate(bounded(batches), TaskContext.get().partitionId() << 32):
            sets = [shingles(raw) for raw in raw_bytes(batch)]
            sizes = [len(s) for s in sets]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
            values = np.concatenate(sets)
            part = ((values >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.uint32)
            counts = np.bincount(part * np.int64(len(sets)) + np.repeat(np.arange(len(sets)), sizes), minlength=parts * len(sets)).astype(np.uint32).reshape(parts, -1)
            order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
            lower = values[order].astype(np.uint32)
            ends = counts.sum(axis=1).cumsum().tolist()
            ids = batch.column("id")
            lists = [pa.ListArray.from_arrays([0, len(sets)], x) for x in (ids, batch.column("text_key"), pa.array(sizes, pa.int32()), pa.array(nodes, pa.int64()))]
            empty = [pa.nulls(parts, x.type) for x in lists]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk % parts]), pa.array([chunk]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), *lists],
                ["part", "chunk", "values", "counts", "ids", "keys", "sizes", "nodes"],
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int64()), pa.array([chunk] * parts, pa.int64()),
                 pa.array([lower[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary()), pa.array([c.tobytes() for c in counts], pa.binary()), *empty],
                ["part", "chunk", "values", "counts", "ids", "keys", "sizes", "nodes"],
            )

    def count(table: pa.Table) -> pa.Table:
        """Within one part: for each chunk, how many of each document's shingles occur in two documents or more."""
        packed = [(i, x, c) for i, (x, c) in enumerate(zip(table["values"].to_pylist(), table["counts"].to_pylist())) if x is not None]
        if packed:
            values = np.frombuffer(b"".join(x for _, x, _ in packed), np.uint32)
            order = np.argsort(values)
            ordered = values[order]
            same = np.zeros(len(values) + 1, bool)
            same[1:-1] = ordered[1:] == ordered[:-1]
            twice = np.empty(len(values), bool)
            twice[order] = same[1:] | same[:-1]
        at = 0
        found = dict.fromkeys(range(table.num_rows))
        for i, x, c in packed:
            counts = np.frombuffer(c, np.uint32)
            own = twice[at : at + len(x) // 4]
            found[i] = np.bincount(np.repeat(np.arange(len(counts)), counts)[own], minlength=len(counts)).astype(np.uint32).tobytes()
            at += len(own)
        result = pa.array(found.values(), pa.binary())
        return pa.table([table["chunk"], result, *(table[c] for c in ("ids", "keys", "sizes", "nodes"))], ["chunk", "shared", "ids", "keys", "sizes", "nodes"])

    def add(table: pa.Table) -> pa.Table:
        """The rows of one chunk, with the sum over all parts."""
        total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in table["shared"].to_pylist() if x is not None)
        own = table.filter(pc.is_valid(table["ids"])).combine_chunks()
        columns = [own[c].combine_chunks().flatten() for c in ("ids", "keys", "sizes", "nodes")]
        return pa.table([*columns, pa.array(total, pa.int64())], ["id", "text_key", "size", "node", "shared"])

    packed = docs.mapInArrow(pack, f"part bigint, chunk bigint, values binary, counts binary, {rows}")
    counted = packed.groupBy("part").applyInArrow(count, f"chunk bigint, shared binary, {rows}")
    return counted.groupBy("chunk").applyInArrow(add, f"id {kind}, text_key bigint, size int, node bigint, shared bigint")


def _bands() -> np.ndarray:
    """The smallest size of each band."""
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return np.array(starts)


BANDS = _bands()


def _segments(tokens: np.ndarray, band: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Segment count of a band, each token's segment and hash, and the hash of each segment's set."""
    count = int(2 * (BANDS[band + 1] - 1) // 7) // 2 + 1
    count += count // SPARE
    mixed = _mix(tokens + np.uint64(band))
    segment = ((mixed >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    mixed = _mix(mixed)
    sums = np.zeros(count, np.uint64)
    np.add.at(sums, segment, mixed)
    return count, segment, mixed, sums


def _keys(sums: np.ndarray, segment: np.ndarray, band: int, fewer: int) -> np.ndarray:
    """Signatures of segments' sets; ``fewer`` is 1 for those with one shingle removed by the larger side."""
    return _mix(sums + _mix(segment.astype(np.uint64) * np.uint64(4096) + np.uint64(2 * band + fewer)))


def indexed(tokens: np.ndarray) -> np.ndarray:
    """The signatures under which a set is found: of each segment, and of each with one shingle removed."""
    band = int(np.searchsorted(BANDS, len(tokens), side="right")) - 1
    count, segment, mixed, sums = _segments(tokens, band)
    return np.concatenate([_keys(sums, np.arange(count), band, 0), _keys(sums[segment] - mixed, segment, band, 1)])


def searched(tokens: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The signatures under which a set looks for partners of its size or larger."""
    size, found = len(tokens), []
    most = size * 4 // 3
    for band in range(int(np.searchsorted(BANDS, size, side="right")) - 1, int(np.searchsorted(BANDS, most, side="right"))):
        count, segment, mixed, sums = _segments(tokens, band)
        differences = (size + min(most, int(BANDS[band + 1]) - 1)) // 7
        price = lambda keys: cost[(keys >> np.uint64(46)).astype(np.int64)]
        plain, less = _keys(sums, np.arange(count), band, 0), _keys(sums[segment] - mixed, segment, band, 0)
        more = _keys(sums, np.arange(count), band, 1)
        # A segment searched within one difference stands for two of the differences, one searched as it is for one.
        spare = 2 * count - differences - 1
        # Common signatures are dear, and so are those of segments with few shingles, which unlike sets share by chance.
        held = np.bincount(segment, minlength=count)
        extra = price(plain) + price(more) - 2 + np.bincount(segment, weights=price(less) - 1, minlength=count)
        dearest = np.lexsort((held, -extra, held > 1))
        wide = np.ones(count, bool)
        wide[dearest[: (spare + 1) // 2]] = False
        found += [plain[dearest[spare // 2 :]], more[wide], less[wide[segment]]]
    return np.concatenate(found)


def _each_set(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    tokens = batch.column("tokens")
    values, ends = tokens.values.to_numpy().view(np.uint64), tokens.offsets.to_pylist()
    return (values[a:b] for a, b in zip(ends, ends[1:]))


def signature_costs(sets: DataFrame) -> np.ndarray:
    """How common signatures are, by bin: 1 for all but the clearly common ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for tokens in _each_set(batch):
                np.add.at(total, (indexed(tokens) >> np.uint64(46)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bin", "n"])

    counts = keep(sets.select("tokens").mapInArrow(count, "bin int, n bigint").groupBy("bin").agg(F.sum("n").alias("n")), "signature-counts")
    mean = counts.agg(F.sum("n")).first()[0] or 0
    cost = np.ones(BINS)
    for row in counts.where(F.col("n") > 4 * mean / BINS + 8).collect():  # a quarter of the bins at most
        cost[row["bin"]] = row["n"]
    return cost


def signatures(sets: DataFrame, parts: int) -> DataFrame:
    """(key, node, size, rare, label, hub): the signatures by which a set finds one of another label.

    A set has a signature for being found, for looking, or both. They travel
    packed, many of one part of all keys in a row, and most end there. ``hub`` is
    the set with the fewest ``rare`` shingles of those with the same signature.
    """
    shared = sets.sparkSession.sparkContext.broadcast(signature_costs(sets))
    names = ["part", "keys", "roles", "counts", "nodes", "sizes", "labels", "rares"]

    def packed(owners: list[tuple[int, int, int, int]], keys: list[np.ndarray], roles: list[np.ndarray]) -> pa.RecordBatch:
        all_keys, all_roles = np.concatenate(keys), np.concatenate(roles)
        part = ((all_keys >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
        owner = np.repeat(np.arange(len(owners)), [len(k) for k in keys])
        counts = np.bincount(part * len(owners) + owner, minlength=parts * len(owners)).astype(np.uint32).reshape(parts, -1)
        order = np.argsort(part, kind="stable")
        all_keys, all_roles, ends = all_keys[order], all_roles[order], counts.sum(axis=1).cumsum().tolist()
        slices = list(zip([0, *ends], ends))
        info = [np.array(x, np.int64).tobytes() for x in zip(*owners)]
        columns = [[all_keys[a:b].tobytes() for a, b in slices], [all_roles[a:b].tobytes() for a, b in slices], [c.tobytes() for c in counts], *([x] * parts for x in info)]
        return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], names)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, keys, roles, total = [], [], [], 0
        for batch in batches:
            for owner, tokens in zip(zip(*(batch.column(c).to_pylist() for c in ("node", "size", "label", "rare"))), _each_set(batch)):
                a, b = np.unique(indexed(tokens)), np.unique(searched(tokens, shared.value))
                owners.append(owner)
                keys.append(np.union1d(a, b))
                roles.append((np.isin(keys[-1], a) + 2 * np.isin(keys[-1], b)).astype(np.uint8))
                total += len(keys[-1])
                if total > 1_000_000:
                    yield packed(owners, keys, roles)
                    owners, keys, roles, total = [], [], [], 0
        if owners:
            yield packed(owners, keys, roles)

    def mixed(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist()]
        counts = column("counts", np.uint32)
        keys, roles = np.concatenate(column("keys", np.uint64)), np.concatenate(column("roles", np.uint8))
        node, size, label, rare = (np.concatenate([np.repeat(x, c) for x, c in zip(column(name, np.int64), counts)]) for name in names[4:])
        order = np.lexsort((_mix(node.view(np.uint64)), rare, keys))
        keys, node, size, rare, label, roles = (x[order] for x in (keys, node, size, rare, label, roles))
        found, looks = roles & 1 > 0, roles & 2 > 0
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        lengths = np.diff(np.append(starts, len(keys)))
        least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max
        low = [np.minimum.reduceat(np.where(role, label, most), starts) for role in (found, looks)]
        high = [np.maximum.reduceat(np.where(role, label, least), starts) for role in (found, looks)]
        both = (low[0] <= high[0]) & (low[1] <= high[1])
        open_ = np.repeat(both & (np.minimum(*low) != np.maximum(*high)), lengths)
        hub = np.repeat(starts, lengths)[open_]
        hubs = pa.StructArray.from_arrays([pa.array(x[hub]) for x in (node, size, rare, label)], ["node", "size", "rare", "label"])
        columns = [keys.view(np.int64), node, size, rare, label]
        return pa.table([*(pa.array(c[open_]) for c in columns), hubs], ["key", "node", "size", "rare", "label", "hub"])

    rows = sets.select("node", "size", "label", "rare", "tokens").mapInArrow(sign, "part bigint, " + ", ".join(f"{n} binary" for n in names[1:]))
    return rows.groupBy("part").applyInArrow(mixed, "key bigint, node bigint, size bigint, rare bigint, label bigint, hub struct<node bigint, size bigint, rare bigint, label bigint>")


def alike(size_a: Column, size_b: Column, both: Column) -> Column:
    """Whether two sets with so many common elements have a Jaccard similarity of three quarters or more."""
    return 7 * both >= 3 * (size_a + size_b)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """At least one bit for each element: whether an odd number of elements fall on it.

    Two sketches differ in no more bits than their sets do in elements.
    """
    words = 1 << max(0, (len(tokens) - 1).bit_length() - 6)
    mixed = _mix(tokens ^ _ODD[0])
    bits = np.zeros(words, np.uint64)
    np.bitwise_xor.at(bits, (mixed >> np.uint64(6)).astype(np.int64) & (words - 1), np.uint64(1) << (mixed & np.uint64(63)))
    return bits


def maybe_alike(size_a: Column, size_b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """False only where the sketches show that two sets differ in too many elements."""
    words = F.least(F.size(sketch_a), F.size(sketch_b))
    xor = lambda x, y: x.bitwiseXOR(y)
    # Sizes near each other make one sketch twice as long as the other at most.
    folded = lambda x: F.when(F.size(x) > words, F.zip_with(F.slice(x, 1, words), F.slice(x, words + 1, words), xor)).otherwise(x)
    differ = F.aggregate(F.zip_with(folded(sketch_a), folded(sketch_b), xor), F.lit(0), lambda n, x: n + F.bit_count(x))
    return 7 * differ <= size_a + size_b


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b), near each other in size, whose whole sets are alike.

    Sketches rule out nearly all others before whole sets are sent.
    """
    brief = lambda x: sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    pairs = pairs.join(brief("a"), "a").join(brief("b"), "b").where(maybe_alike(*map(F.col, ("size_a", "size_b", "sketch_a", "sketch_b"))))
    pairs = keep(pairs.select("a", "b"), "pairs")
    nodes = keep(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    some = sets.join(nodes, "node", "left_semi")
    side = lambda x: some.select(F.col("node").alias(x), F.col("tokens").alias(f"tokens_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(alike(F.size("tokens_a"), F.size("tokens_b"), common)).select("a", "b")


def _may_be_alike(size_a: Column, rare_a: Column, size_b: Column, rare_b: Column) -> Column:
    """Whether two sets can be alike, given how many of their shingles no other text has."""
    return alike(size_a, size_b, F.least(size_a - rare_a, size_b - rare_b)) & (F.greatest(size_a, size_b) >= 3)


def _links_to_hubs(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets and the hubs of their keys."""
    near = rows.where((F.col("label") != F.col("hub.label")) & _may_be_alike(*map(F.col, ("size", "rare", "hub.size", "hub.rare"))))
    return keep(verified(near.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct(), sets), "new-links")


def _with_hubs(rows: DataFrame, order: Column) -> DataFrame:
    """The rows whose keys join different labels, with the first set of each key by ``order``."""
    hub = F.min_by(F.struct("node", "size", "rare", "label"), order).alias("hub")
    mixed = rows.groupBy("key").agg(F.min("label").alias("lo"), F.max("label").alias("hi"), hub).where("lo <> hi").select("key", "hub")
    return rows.join(mixed, "key")


def pairs_by_rare_shingles(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets with different labels, among them all that are alike.

    With all shingles in one order, the rarest first, no two sets share more than
    what each has left from the first shared one on. Alike sets share most of
    theirs, so that one comes early in both. Sets meet where they share such a shingle
    and their sizes leave room for enough others, and members of one label never do.
    ``sets`` has ``node``, ``size``, ``label`` and ``tokens``.
    """
    each = sets.select("node", "size", "label", F.explode("tokens").alias("token"))
    # A shingle of one label only connects nothing; all such come first in the order.
    shared = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo <> hi").select("token", "n")
    from_last = Window.partitionBy("node").orderBy(F.desc("n"), "token")
    early = each.join(shared, "token").withColumn("left", F.row_number().over(from_last)).where("4 * left >= 3 * size")
    early = keep(early.select("token", "node", "size", "label", "left"), "rare-shingles")

    step = lambda size: F.floor(F.log(size) * SIZE_STEPS).cast("int")
    steps = lambda least, most: F.explode(F.sequence(step(least), step(most)))
    most = F.floor((7 * F.col("left") - 3 * F.col("size")) / 3)  # size of a partner
    least = F.ceil(3 * F.col("size") / 4)
    named = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "label", "left")]
    small = early.where(most >= F.col("size")).select("token", step(F.col("size")).alias("lower"), steps(F.col("size"), most).alias("upper"), *named("a"))
    large = early.where(most >= least).select("token", steps(least, F.least(most, "size")).alias("lower"), step(F.col("size")).alias("upper"), *named("b"))
    key = ["token", "lower", "upper"]
    labels = large.groupBy(*key, "label_b").agg(F.min("size_b").alias("least_size"), F.max("left_b").alias("most_left"))
    enough = lambda size, left: alike(F.col("size_a"), F.col(size), F.least("left_a", left))
    met = small.join(labels, key).where((F.col("label_a") != F.col("label_b")) & enough("least_size", "most_left"))
    pairs = met.join(large, [*key, "label_b"]).where((F.col("size_a") <= F.col("size_b")) & enough("size_b", "left_b"))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    return rows.join(components(links), "node", "left").withColumn("label", F.coalesce("label", "node"))


def find_links(sets: DataFrame, parts: int) -> DataFrame:
    """Links (a, b) between alike sets: enough to connect whatever is alike, not every pair.

    ``sets`` has ``node``, ``size``, ``tokens`` (sorted distinct hashes), ``rare`` (how
    many of them no other text has) and ``sketch``.
    """
    # Most copies share one of their first hashes. Connecting them now leaves few signatures that matter.
    first = sets.select("node", "size", F.col("node").alias("label"), "rare", F.explode(F.slice("tokens", 1, 4)).alias("key"))
    links = _links_to_hubs(_with_hubs(first, F.struct("rare", "node")), sets)
    rows = keep(signatures(_labelled(sets, links), parts), "signatures")
    links = links.union(_links_to_hubs(rows, sets))
    # What is still apart is compared with another set of its key, and then with all that share rare shingles.
    rows = _labelled(rows.drop("hub", "label"), links)
    rows = keep(_with_hubs(rows, F.xxhash64("node")), "open-rows")
    links = links.union(_links_to_hubs(rows, sets))
    apart = _labelled(rows.select("node").distinct(), links)
    pairs = pairs_by_rare_shingles(sets.select("node", "size", "tokens").join(apart, "node"))
    return keep(links.union(verified(pairs, sets)), "links-found")


def _grouped(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, text_key, size, label, component_id) of every row; rows without shingles have no label."""
    spark = docs.sparkSession
    text = _text(text_column)
    own = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = keep(count_shared(own, parts), "shingle-counts")

    classes = keep(rows.where("size > 0").groupBy("node").agg(F.min("id").alias("least"), F.min("text_key").alias("text_key"), F.min(F.col("size") - F.col("shared")).cast("int").alias("rare"), F.max((4 * F.col("shared") >= 3 * F.col("size")) & (F.col("size") >= 3)).alias("open")), "equal-sets")
    chosen = keep(classes.where("open").groupBy("text_key").agg(F.min("rare").alias("rare")), "open-texts")
    # Half of each key is enough to pass over nearly all other texts, and Spark can broadcast it for longer.
    brief = keep(chosen.select(F.shiftright("text_key", 32).cast("int").alias("brief")).distinct(), "open-texts-brief")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = [shingles(raw) for raw in raw_bytes(batch)]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
            ends = np.cumsum([0] + [len(s) for s in sets], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
            sketches = pa.array([sketch(s).view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(np.diff(ends)), tokens, batch.column("rare"), sketches], ["node", "size", "tokens", "rare", "sketch"])

    texts = own.select("text_key", "text").join(brief, F.shiftright("text_key", 32).cast("int") == F.col("brief"), "left_semi")
    # Copies of one text are folded before the shuffle, so that none of them travel to one task.
    texts = texts.groupBy("text_key").agg(F.min("text").alias("text")).join(chosen.hint("merge"), "text_key").select("text", "rare")
    sets = keep(texts.mapInArrow(build, "node bigint, size int, tokens array<bigint>, rare int, sketch array<bigint>"), "shingle-sets")
    labels = components(find_links(sets, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    grouped = classes.join(labels, "node", "left").select("node", "least", F.coalesce("label", "node").alias("label"))
    least = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    named = keep(grouped.join(least, "label").select("node", "label", "component_id"), "components")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    return rows.join(named, "node", "left").select("id", "text_key", "size", "label", component)


def _text(text_column: str) -> Column:
    return F.coalesce(F.col(text_column).cast("string"), F.lit(""))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near duplicates of every document.

    Returns the id column, ``n_shingles`` (distinct shingles of the whole text)
    and ``component_id``, the smallest id among all documents that can be reached
    over links, itself included; one row for each input row. Texts are linked at
    a Jaccard similarity of three quarters or more. Null and empty texts and those
    of white space have no shingles and stay alone. Other columns are not read.
    """
    rows = _grouped(docs, id_column, text_column)
    return rows.select(F.col("id").alias(id_column), F.col("size").cast("long").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates, that with the smallest id.

    Of a row that is there several times, one stays. Documents without shingles
    all stay. The columns are those of ``docs``.
    """
    rows = keep(_grouped(docs, id_column, text_column).where("label IS NOT NULL").groupBy("label", "id", "text_key").count(), "groups")
    first = rows.groupBy("label").agg(F.min(F.struct("id", "text_key")).alias("first"))
    marked = rows.join(first, "label").withColumn("stays", F.struct("id", "text_key").eqNullSafe(F.col("first")))
    others = keep(marked.where("NOT stays").select("id", "text_key").distinct(), "copies")
    repeated = keep(marked.where("stays AND count > 1").select("id", "text_key").distinct(), "repeated-rows")
    same = lambda these: docs[id_column].eqNullSafe(these["id"]) & (F.xxhash64(_text(text_column)) == these["text_key"])
    left = docs.join(others.hint("merge"), same(others), "left_anti")  # they grow with the corpus
    if repeated.isEmpty():
        return left
    return left.join(repeated, same(repeated), "left_anti").union(left.join(repeated, same(repeated), "left_semi").dropDuplicates([id_column, text_column]))
