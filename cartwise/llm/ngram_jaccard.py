"""Link documents whose sets of word shingles are similar (Jaccard).

Candidates come from the pigeonhole principle.  Shingles are hashed into
segments; two similar sets differ in at most H shingles, so of H + 1 segments
one holds the same shingles in both, and its hash is a common signature.

* Sets are handled by bands of sizes, each with its own number of segments.  A
  set emits the first segments of its band only, as many as its own H needs.
* Small sets would have segments of one shingle or none.  In their bands fewer,
  larger segments are cheaper: each also emits its one-deletion neighbourhood
  (its hash without one shingle), and so tolerates one difference.
* A set emits somewhat more segments than H + 1 and may in return ignore the
  most frequent signatures it has: passages that many documents share cost
  little, and no link is lost.
* Empty segments say nothing.  Sets that need them to reach H + 1 ("sparse"
  ones) emit them too; two similar sets of which one isn't sparse meet in
  another segment.

Every candidate is verified on the full sets.  Groups of copies are never
written out as pairs: exact copies count as one class, and classes first meet
one hub each; only signatures that still join separate components are followed
up pair by pair.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm import tables
from cartwise.llm.components import connected_components
from cartwise.llm.shared import bucket_count, pack, packed_schema, shared_rows
from cartwise.llm.words import SPACED, mix, sequences, word_blocks

SHINGLE = 5
SIMILARITY = 80          # per cent of the union
DELETION_BELOW = 32      # bands of smaller sets use one-deletion neighbourhoods
HUB_ROUNDS = 3           # at most; what they leave is compared pair by pair
BLOCK = 500              # classes of one signature that are compared at a time
OUTLINE = 1024           # bits of a set's outline
SHARE = 1000             # pairs of one hub that are verified together
SENT_ROWS = 500_000      # up to so many names are sent to where texts are; more are joined by a shuffle
SIGNATURE = {"signature": "long", "class": "long", "spare": "byte"}


def _differences(size, percent: int):
    """Most shingles in which a set of ``size`` and a larger similar one differ:
    their union is at most size / t, their intersection at least t times that."""
    return size * (100 - percent) // percent


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


@lru_cache(maxsize=None)
def _band(number: int, percent: int) -> tuple[int, bool, np.ndarray, np.ndarray, np.ndarray]:
    """Band of sizes [2^number, 2^(number + 1)): number of segments, whether they
    have deletion neighbourhoods, for each size how many of them it emits and in how
    many shingles it may differ, and for each segment a hash of its place."""
    size = np.arange(1 << number, 2 << number)
    needed = _differences(size, percent) + 1
    if size[-1] < DELETION_BELOW:
        emitted = -(-needed // 2) + (needed > 1)
        return int(emitted[-1]), True, emitted, needed - 1, _places(number, emitted[-1])
    segments = int(needed[-1] * 1.05 + np.sqrt(needed[-1])) + 1
    filled = 1 - np.exp(-size / segments)
    emitted = np.ceil(needed / filled + np.sqrt(needed)).astype(np.int64)
    emitted = np.minimum(np.maximum.accumulate(emitted), segments)
    return segments, False, emitted, needed - 1, _places(number, segments)


def _places(number: int, segments: int) -> np.ndarray:
    return mix(np.arange(segments, dtype=np.uint64) + np.uint64(number << 40))


def _signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures (uint64) of one set of hashed shingles, and for each how many of
    its band the set can do without.  The lowest bit of a signature tells whether
    its band is odd."""
    size, out, spare = len(shingles), [], [0, 0]
    own = size.bit_length() - 1
    smallest = -(-size * percent // 100)
    for number in range(smallest.bit_length() - 1, own + 1):
        segments, deletions, emitted, differences, place = _band(number, percent)
        low, high = max(smallest, 1 << number), min(size, (2 << number) - 1)
        count = int(emitted[high - (1 << number)])
        value = mix(shingles + np.uint64(number))
        segment = ((value >> np.uint64(40)) * np.uint64(segments) >> np.uint64(24)).astype(np.int64)
        near = segment < count
        value, segment = value[near], segment[near]
        total = np.zeros(count, np.uint64)
        np.add.at(total, segment, value)
        held = np.bincount(segment, minlength=count)
        place = place[:count]
        # Is every possible partner's need met by segments that say something?
        reach = np.cumsum(np.minimum(held, 2 if deletions else 1))
        partners = slice(low - (1 << number), high + 1 - (1 << number))
        margin = int((reach[emitted[partners] - 1] - differences[partners]).min()) - 1
        sparse = margin < 0
        spare[number % 2] = 0 if deletions else min(max(margin, 0), 127)
        odd = np.uint64(number % 2)
        whole = np.ones(count, bool) if sparse else held > 0
        out.append(mix(total[whole] + place[whole]) & ~np.uint64(1) | odd)
        if deletions:
            use = np.ones(len(value), bool) if sparse else held[segment] > 1
            out.append(mix((total[segment] - value + place[segment])[use]) & ~np.uint64(1) | odd)
    signatures = _distinct(np.concatenate(out))
    return signatures, np.array(spare, np.int8)[(signatures & np.uint64(1)).astype(np.intp)]


def shingle_sets(texts: pa.Array, length: int):
    """(row, distinct hashed shingles) of every text that has words."""
    for begin, end, words in word_blocks(texts, SPACED, lower=True):
        grams = sequences(words.hash, length)
        for row in range(begin, end):
            low, high = words.first[row - begin], words.first[row - begin + 1]
            if high - low >= length:
                yield row, _distinct(grams[low:high - length + 1])
            elif high > low:
                yield row, sequences(words.hash[low:high], int(high - low)) + np.uint64(high - low)


def _class_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64)
                             + np.uint64(len(shingles))])).view(np.int64)[0])


def _describe(length: int):
    """Task function: size, class and outline of sets.  Each bit of an outline tells
    whether the number of shingles that fall on it is odd."""
    def run(batches):
        for batch in batches:
            size = np.zeros(batch.num_rows, np.int64)
            name = [None] * batch.num_rows
            outline = [None] * batch.num_rows
            for row, shingles in shingle_sets(batch["text"], length):
                size[row], name[row] = len(shingles), _class_of(shingles)
                counts = np.bincount((shingles % np.uint64(OUTLINE)).astype(np.int64),
                                     minlength=OUTLINE)
                outline[row] = np.packbits(counts % 2 == 1).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(size), pa.array(name, pa.int64()),
                 pa.array(outline, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "class", "outline"])
    return run


def _sign(length: int, percent: int, buckets: int):
    """Task function: texts to signatures, once for each class of a batch."""
    def run(batches):
        for batch in batches:
            found = {}
            for _, shingles in shingle_sets(batch["text"], length):
                name = _class_of(shingles)
                if name not in found:
                    found[name] = _signatures(shingles, percent)
            if found:
                signature, spare = (np.concatenate(part) for part in zip(*found.values()))
                names = np.repeat(np.array(list(found), np.int64),
                                  [len(part) for part, _ in found.values()])
                yield pack("signature", {"signature": signature.view(np.int64), "class": names,
                                         "spare": spare}, buckets, short=True)
    return run


def _verify(length: int, percent: int):
    """Task function: keep the pairs whose sets are similar, by the full texts.  Each
    hub's own row (without a ``class``) comes just before those to compare with it."""
    def run(batches):
        hub = None
        for batch in batches:
            names, similar = batch["class"].to_pylist(), np.zeros(batch.num_rows, bool)
            for row, own in shingle_sets(batch["text"], length):
                if names[row] is None:
                    hub = own
                else:
                    both = len(np.intersect1d(own, hub, assume_unique=True))
                    similar[row] = 100 * both >= percent * (len(own) + len(hub) - both)
            yield batch.select(["class", "hub"]).filter(pa.array(similar))
    return run


def _may_be_similar(one, two, size_one, size_two, percent: int) -> np.ndarray:
    """Do sizes and outlines leave it open whether sets are similar?  Two sets
    differ at least as much as their outlines do."""
    apart = np.bitwise_count(one ^ two).sum(axis=-1, dtype=np.int64)
    return ((apart * (100 + percent) <= (100 - percent) * (size_one + size_two))
            & (np.minimum(size_one, size_two) * 100 >= np.maximum(size_one, size_two) * percent))


def _outlines(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, OUTLINE // 64)


def _close_to_hub(percent: int):
    """Task function: pairs of a class and a hub that may be similar."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                open_pairs = _may_be_similar(
                    _outlines(batch["outline"]), _outlines(batch["hub_outline"]),
                    batch["size"].to_numpy(), batch["hub_size"].to_numpy(), percent)
                yield batch.select(["class", "hub"]).filter(pa.array(open_pairs))
    return run


def _close_within(percent: int):
    """Task function: pairs that may be similar among classes with a common
    signature that aren't in one component yet.  A large group comes in blocks,
    every two of which meet once."""
    def run(batches):
        for batch in batches:
            out = [np.empty((0, 2), np.int64)]
            for row in range(batch.num_rows):
                group = batch["members"][row].values
                name, label, size, block = (group.field(c).to_numpy()
                                            for c in ("class", "label", "size", "block"))
                outline = _outlines(group.field("outline"))
                crossing = batch["one"][row].as_py() != batch["two"][row].as_py()
                for i in range(len(name) - 1):
                    rest = np.flatnonzero(label[i + 1:] != label[i]) + i + 1
                    if crossing:
                        rest = rest[block[rest] != block[i]]
                    if len(rest):
                        rest = rest[_may_be_similar(outline[rest], outline[i], size[rest], size[i],
                                                    percent)]
                        out.append(np.column_stack([np.maximum(name[rest], name[i]),
                                                    np.minimum(name[rest], name[i])]))
            pairs = np.unique(np.concatenate(out), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             ["class", "hub"])
    return run


def _without_frequent(shared: DataFrame) -> DataFrame:
    """Leave out the most frequent signatures of each class, as many as it can
    spare.  All classes rank signatures alike, so two similar ones still have the
    rarest of their common signatures."""
    shared = shared.distinct()
    count = shared.groupBy("signature").agg(F.count("*").alias("n"))
    odd = F.col("signature").bitwiseAND(F.lit(1))
    order = Window.partitionBy("class", odd).orderBy(F.desc("n"), F.desc("signature"))
    ranked = shared.join(count, "signature").withColumn("rank", F.row_number().over(order))
    return tables.stored(ranked.filter("rank > spare").select("signature", "class", "n"),
                         "rare-signatures")


def _labelled(shared: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add ``label``, the component of each class so far (at first, itself)."""
    if labels is None:
        return shared.withColumn("label", F.col("class"))
    return shared.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "label", F.coalesce("component", "class")).drop("component")


def link_similar(documents: DataFrame, length: int = SHINGLE,
                 percent: int = SIMILARITY) -> DataFrame:
    """Group documents by similar word shingles.

    Texts are lower-cased (A-Z) and split at white space; a text of fewer than
    ``length`` words has one shingle, its whole word sequence.  Two documents
    link when the intersection of their sets is at least ``percent`` of the
    union.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id that links lead to.  Null, empty and blank texts have no shingles
    and link with nothing.  Rows that repeat an id stay, each with the component of
    its text; one whose documents all have a null id has a null ``component_id``.
    """
    sets, named = _components(documents, length, percent)
    named = named.select("class", F.col("first.doc_id").alias("component_id"))
    return sets.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _components(documents: DataFrame, length: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """All rows with their ``class`` of equal sets, and for each class the ``first``
    document that links lead to: the one with the smallest id, null being last."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.xxhash64("text").alias("text_hash"))
    sets = tables.stored(texts.mapInArrow(
        _describe(length), "doc_id long, text_hash long, n_shingles long, class long, outline binary"),
        "shingle-sets")
    classes = tables.stored(
        sets.filter("class is not null").groupBy("class").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("first"),
            F.min("n_shingles").alias("size"),
            F.min("outline").alias("outline")), "classes")
    signed = texts.filter("text is not null").mapInArrow(
        _sign(length, percent, bucket_count(documents.sparkSession)), packed_schema(SIGNATURE, short="signature"))
    signatures = tables.stored(
        shared_rows(signed, "signature", SIGNATURE, member="class", short=True), "signatures")
    rare = _without_frequent(signatures)
    tables.discard(signatures)

    def verified(close: DataFrame) -> DataFrame:
        close = tables.stored(close, "close-pairs")
        # One text of each class that is still in question
        wanted = tables.stored(close.select("class").union(close.select("hub")).distinct()
                               .join(classes, "class").select("class", "first.*"), "wanted")
        sent = F.broadcast(wanted) if wanted.count() <= SENT_ROWS else wanted
        bodies = tables.stored(texts.alias("t").join(  # ids may be null, or repeat with other texts
            sent.alias("w"), F.col("t.doc_id").eqNullSafe(F.col("w.doc_id"))
            & (F.col("t.text_hash") == F.col("w.text_hash"))).select("class", "text")
                               .dropDuplicates(["class"]), "texts")
        # A hub's text goes once to each share of its pairs
        shares = close.groupBy("hub").agg(F.ceil(F.count("*") / SHARE).alias("shares"))
        members = close.join(shares, "hub").withColumn("share", F.pmod(F.xxhash64("class"), "shares")) \
            .join(bodies, "class").select("hub", "share", "class", "text")
        hubs = shares.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))) \
            .join(bodies.withColumnRenamed("class", "hub"), "hub") \
            .select("hub", "share", F.lit(None).cast("long").alias("class"), "text")
        found = tables.stored(
            hubs.union(members).repartition("hub", "share").sortWithinPartitions("hub", "share", "class")
            .select("class", "hub", "text").mapInArrow(_verify(length, percent), "class long, hub long"), "links")
        tables.discard(close, wanted, bodies)
        return found

    # First, each class meets hubs of other components.  The best hub of a group of
    # copies is its most typical text, the one whose signatures are most frequent;
    # chance varies the choice from the second round on.  A quarter of the
    # signatures is enough to choose hubs; all count below.
    typical = rare.groupBy("class").agg(F.sum("n").alias("typical"))
    some = tables.stored(rare.filter("signature % 8 in (0, 1)").join(typical, "class").drop("n"),
                         "hub-signatures")
    outlines = classes.select("class", "size", "outline")
    links = labels = None
    total = 0
    for turn in range(HUB_ROUNDS):
        chance = F.pmod(F.xxhash64(F.lit(turn), "class"), F.lit(1000)) if turn else F.lit(1)
        labelled = _labelled(some, labels)
        hubs = labelled.groupBy("signature").agg(F.max(F.struct(
            (F.col("typical") * chance).alias("rank"), F.col("class").alias("hub"),
            F.col("label").alias("hub_label"))).alias("h")).select("signature", "h.*")
        star = (labelled.join(hubs, "signature").filter("label != hub_label")
                .groupBy("class", "hub").agg(F.count("*").alias("n")).groupBy("class")
                .agg(F.max_by("hub", F.struct("n", "hub")).alias("hub")))
        other = outlines.toDF("hub", "hub_size", "hub_outline")
        close = star.join(outlines, "class").join(other, "hub").mapInArrow(
            _close_to_hub(percent), "class long, hub long")
        found = verified(close)
        links = found if links is None else links.unionByName(found)
        new = found.count()
        if turn and new * 100 <= total:  # too few to pay for another round
            break
        total += new
        labels = connected_components(links, "class", "hub")

    # Then, all pairs that share a signature but not yet a component.  Similar sets
    # share many signatures; of those with the same members one is enough.
    labelled = _labelled(rare.drop("n"), labels)
    still_open = (labelled.groupBy("signature").agg(
        (F.min("label") != F.max("label")).alias("open"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("class")).alias("group")).filter("open")
        .groupBy("group", "n").agg(F.min("signature").alias("signature"))
        .select("signature", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    member = F.struct("class", "label", "size", "block", "outline")
    groups = (labelled.join(still_open, "signature").join(outlines, "class")
              .withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .groupBy("signature", F.least("block", "other").alias("one"),
                       F.greatest("block", "other").alias("two"))
              .agg(F.collect_list(member).alias("members")))
    pairs = groups.select("one", "two", "members").mapInArrow(
        _close_within(percent), "class long, hub long").distinct()
    labels = connected_components(links.unionByName(verified(pairs)), "class", "hub")
    tables.discard(rare, some)

    named = classes.join(labels.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "first", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    return sets, named.drop("first").join(smallest, "component").select("class", "first")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingle counts and components."""
    return link_similar(tables.read(spark, tables_dir, "documents"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """Of every group of similar documents, the row with the smallest doc_id; one with
    a null id if there is no other."""
    sets, named = _components(documents, SHINGLE, SIMILARITY)
    first = named.select("first.doc_id", "first.text_hash").union(
        sets.filter("class is null").select("doc_id", "text_hash")).distinct()
    rows = tables.set_aside(documents, "doc_id", "text")
    kept = rows.join(first.toDF("kept_id", "kept_text"), F.col("doc_id").eqNullSafe(F.col("kept_id"))
                          & (F.xxhash64("text") == F.col("kept_text")), "left_semi")
    order = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1))
    return kept.withColumn("copy", F.row_number().over(order)).filter("copy = 1") \
        .select(tables.put_back(documents.columns, "doc_id", "text"))
