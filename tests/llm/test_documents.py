"""Operators on documents against brute force, odd rows included. All texts are made up."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import decontamination, exact_dedup, gray_index, mixing, simhash
from tillroll.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, n_chars long, salt int, digest string, size int"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
TEXTS = ["a b\tc", "abc", "a  b c ", "", None, " \n", "Über Maß", "übermaß", LONG, LONG + " end", "x y z w v", "X Y z w v", "abc"]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beyond the needed ones have names that the operators use inside."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", None, 1, "d", 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")


def _equal_texts(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    return {
        doc: (min(group)[1], len(group), hashlib.sha256(text.encode()).hexdigest()) for text, group in groups.items() for _, doc in group
    }


def test_exact_duplicates(docs, sample):
    for table in (docs, sample):
        want = _equal_texts(table.select("doc_id", "text").collect())
        got = exact_dedup.duplicate_groups(table).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
        assert sum(r.kept for r in got) == len({v[0] for v in want.values()})
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({v[0] for v in _equal_texts(enumerate(TEXTS)).values()})


def test_exact_duplicates_compare_contents_where_digests_collide(docs):
    want = {doc: v[:2] for doc, v in _equal_texts(enumerate(TEXTS)).items()}
    got = exact_dedup.duplicate_groups(docs, digest=lambda text: F.lit("same")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want


def test_operators_take_an_empty_table(docs, spark):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([(1, "some item of the test set")], "item_id long, text string")
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert decontamination.find_items(none, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, most):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= most:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {p: find(p) for p in prints}


def test_near_duplicates(docs, sample):
    for table in (docs, sample.where("doc_id < 300")):
        prints = {r.doc_id: _fingerprint(r.text) for r in table.collect()}
        groups = _components(prints, 4)
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(table).collect()}
        assert got == {d: (f"{p:016x}", groups[d]) for d, p in prints.items()}
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def _clustered_prints(seed, n):
    """Fingerprints around a few centres, some chained to others, and some far from all."""
    random = np.random.default_rng(seed)
    centres = random.integers(0, 2**64, 5, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (3, n), dtype=np.uint64))
    return np.unique(np.r_[centres[random.integers(0, 5, n)] ^ flips, random.integers(0, 2**64, n, dtype=np.uint64)])


@pytest.mark.parametrize("node_size", [1 << 20, 40])
def test_near_links_connect_what_all_pairs_connect(spark, node_size):
    prints = _clustered_prints(1, 300)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    roots = connected_components(simhash.near_links(table, 4, node_size))
    found = {r.vertex % 2**64: r.root % 2**64 for r in roots.collect()}
    want = _components({int(p): int(p) for p in prints}, 4)
    parts = lambda names: {frozenset(p for p in names if names[p] == r) for r in set(names.values())}
    assert parts({int(p): found.get(int(p), int(p)) for p in prints}) == parts(want)


def test_gray_rank_orders_gray_codes():
    codes = np.arange(1000, dtype=np.uint64)
    assert (gray_index.gray_rank(codes ^ (codes >> np.uint64(1))) == codes).all()


def test_mixture_meets_its_targets(sample, docs):
    mixed = mixing.mix_sources(sample).select("doc_id", "source", "text", "mix.*").collect()
    sizes = Counter()
    for r in mixed:
        assert r.size == len((r.text or "").encode().split()) and r.taken <= 2 * r.size
        sizes[r.source] += r.size
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, targets = 1.5 * sum(sizes.values()), set(names), {}
    while full := [s for s in free if left * weights[s] / sum(weights[f] for f in free) > 2 * sizes[s]]:
        for s in full:
            targets[s] = 2 * sizes[s]
            free.discard(s)
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    targets |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    taken, largest = Counter(), Counter()
    for r in mixed:
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in names)
    again = mixing.mix_sources(sample.repartition(7)).select("doc_id", "mix.copies").collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in mixed}
    copies = mixing.mix_sources(docs).agg(F.sum("mix.copies")).first()[0]
    assert mixing.sample_mixture(docs).columns == docs.columns and mixing.sample_mixture(docs).count() == copies


def test_edit_distance_against_dynamic_programming():
    random = np.random.default_rng(3)
    for _ in range(300):
        item, text = ("".join(random.choice(list("abc"), n)) for n in (random.integers(1, 12), random.integers(0, 20)))
        row, best = list(range(len(item) + 1)), (len(item), 0)
        for end, letter in enumerate(text, 1):
            new = [0]
            for i, own in enumerate(item):
                new.append(min(row[i] + (own != letter), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, (new[-1], end))
        assert decontamination.nearest(item, text) == best


def test_benchmark_items_are_found_with_edits(spark, docs):
    item = "The quick brown fox jumps over the lazy dog near the old river bank today"
    edited = item.replace("quick", "quikc").replace("river", "rivr").upper().replace(" ", "\n")
    rows = [(1, f"before {item} after"), (2, LONG + " " + edited), (3, item[:40]), (4, None), (5, ""), (1, item), (6, item.replace("lazy dog", "busy cat"))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "the"), (10, item + " and more")], "item_id long, text string")
    for block in (10, 2_000_000):
        long_items = [(1, 7, 0), (1, 7, 0), (2, 7, 3)]
        found = decontamination.find_items(texts, benchmark, shortest=20, block_chars=block).collect()
        assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == long_items
        found = decontamination.find_items(texts, benchmark, block_chars=block).collect()
        assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == sorted(long_items + [(doc, 9, 0) for doc in (1, 1, 2, 3, 6)])
        kept = decontamination.drop_contaminated(texts, benchmark, block_chars=block)
        assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_short_items_are_found_as_whole_words(spark):
    # Made-up test items and texts.
    benchmark = spark.createDataFrame([(1, "Who wrote  Hamlet?"), (2, "art"), (3, " ")], "item_id long, text string")
    texts = ["Quiz: who WROTE Hamlet? Nobody", "who wrote hamlets", "start of a party", "Modern art", "xwho wrote hamlet?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in decontamination.find_items(docs, benchmark).collect()} == {(0, 1, 0, 23), (3, 2, 0, 10)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == 5
    assert decontamination.drop_contaminated(docs, benchmark, shortest=1).count() == 3
