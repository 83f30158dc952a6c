"""Set joins, token alignment and whitening against plain Python versions. All texts and vectors are made up for the tests."""

import math
import random
import tracemalloc

import numpy as np
import plain
import pyarrow as pa
import pytest

from tripgrid.llm import candidates, ngram_join, token_alignment, whitening

SCHEMA = "doc_id bigint, text string, id string, band int, links string, component_id string"


def words(n, seed, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None, "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def copies():
    """Copies with some words changed, so that pairs lie on both sides of the threshold."""
    rng, out = random.Random(5), []
    for seed in range(12):
        base = words(rng.randrange(5, 200), seed, 60 if seed % 2 else 4000).split()
        for changes in range(8):
            own = base[:]
            for _ in range(changes):
                own[rng.randrange(len(own))] = f"new{rng.random()}"
            out.append(" ".join(own))
    return [*out, out[0], None, "", " \n ", "one", "One", "one two three", "one two three four", "a " * 5000, words(20_000, 3, 5000)]


def test_ngram_join(spark, copies):
    for size, percent in ((4, 85), (2, 60)):
        got = {r[0]: tuple(r[1:]) for r in ngram_join.linked_documents(frame(spark, copies), size, percent).collect()}
        assert got == plain.groups(list(enumerate(copies)), size, percent)
    assert ngram_join.linked_documents(frame(spark, copies).limit(0)).count() == 0


def test_ngram_join_repeated_and_missing_keys(spark):
    text = words(50, 1)
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (5, text), (7, None), (7, words(9, 2))], "doc_id int, text string")
    got = [(r.doc_id, r.component_id) for r in ngram_join.linked_documents(docs).collect()]
    assert sorted(got, key=str) == sorted([(3, 3), (3, 3), (None, 3), (5, 3), (7, 7), (7, 7)], key=str)


def test_ngram_join_of_large_sets(spark):
    """Pairs just above and just below the threshold, in texts with many more n-grams than keys."""
    rng, texts = random.Random(8), []
    for seed in range(40):
        base = words(2000, seed, 10**6).split()
        for changes in (0, 36, 44):  # each changed word takes four n-grams with it
            own = base[:]
            for place in rng.sample(range(499), changes):
                own[4 * place + 2] = f"new{rng.random()}"
            texts.append(" ".join(own))
    got = {r[0]: tuple(r[1:]) for r in ngram_join.linked_documents(frame(spark, texts), 4, 85).collect()}
    assert got == plain.groups(list(enumerate(texts)), 4, 85)
    assert len({component for _, component in got.values()}) < len(texts)


def test_tree_walk_equals_set_comparison():
    rng = random.Random(2)
    for _ in range(300):
        size = rng.choice([3, 30, 900])
        base = sorted(rng.sample(range(size * 2), size))
        sets = [np.array(sorted({x for x in base if rng.random() > cut} | set(rng.sample(range(size * 3), rng.randrange(3))) | {1}), np.uint64)
                for cut in (0, 0.02, 0.1, 0.3, 0.6)]
        probe, others = np.array(base, np.uint64), sorted(s.astype(">u8").tobytes() for s in sets)
        want = [100 * len(a & b) >= 80 * len(a | b) for a in [set(base)] for b in (set(np.frombuffer(s, ">u8").tolist()) for s in others)]
        assert list(ngram_join.walk(probe.astype(">u8").tobytes(), others, 80)) == want


def test_token_alignment(spark):
    paths = token_alignment.default_vocabularies()
    files = [token_alignment.vocabulary_file(spark, p) for p in paths]

    def side(vocabulary):
        return lambda text: [(i, vocabulary.spelled[i]) for i in vocabulary.encode([text])[0]]

    left, right = map(side, map(token_alignment.read, files))
    texts = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b   c \n\n d", "Hello, world! Hello, world!", "naïve café 東京 \U0001F600 x", "▁ odd", "a ▁b",
             "<|endoftext|> and </s> <s>", "x y 　 z", "tab\tand  blanks    \r\n", "12345 67,890.12", "Internationalisation " * 300, words(3000, 1), "=" * 3000, " " * 3000 + "x",
             "é ﬁ", "\x00 \x01"]
    docs = frame(spark, texts)
    want = plain.alignment(list(enumerate(texts)), left, right)

    def result():
        aligned = token_alignment.materialize(token_alignment.align_tokens(docs, *paths), "aligned")
        scored = token_alignment.score_links(aligned, len(token_alignment.read(files[1]).spelled))
        return {r.doc_id: (r.n_left, r.n_right, r.n_groups, r.n_links, r.n_best, r.count_sum, plain.sha(r.groups) if r.groups else "") for r in scored.collect()}

    assert result() == want
    cut = [s for t in texts if t for s in token_alignment.segments(t)]
    assert cut == [t for t in texts if t]
    for rows in (docs.limit(0), docs.where("text IS NULL")):
        aligned = token_alignment.materialize(token_alignment.align_tokens(rows, *paths), "aligned")
        assert [r.n_links for r in token_alignment.score_links(aligned, 32_000).collect()] == [0] * rows.count()


def test_long_texts_are_aligned_in_segments(spark, monkeypatch):
    left, right = (token_alignment.read(token_alignment.vocabulary_file(spark, p)) for p in token_alignment.default_vocabularies())
    text = words(500, 1) + "  two blanks \n end"
    whole = token_alignment.Aligner(left, right).align([text])[0]
    monkeypatch.setattr(token_alignment, "SEGMENT_CHARS", 100)
    short, cut = token_alignment.align_texts(["a b", text], token_alignment.Aligner(left, right))
    assert short.n_groups == 2 and cut[:4] == whole[:4] and cut.links.tolist() == whole.links.tolist()


def check_whitening(spark, vectors, components=4):
    table = spark.createDataFrame([(i, v, 0, 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, n int, x int")
    rows = whitening.whiten(table, "vec_id", "embedding", components).collect()
    good = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in enumerate(vectors) if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = np.array(sorted(set(map(tuple, good.values()))), object)
    n, total = len(x), x.sum(0)
    values, _ = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in good for c in range(1, components + 1)}
    by_row = {}
    for r in rows:
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(good[r.vec_id], total))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-6) and r.identity_error < 1e-6
        by_row.setdefault(tuple(good[r.vec_id]), {})[r.component] = r.whitened
    w = np.array([[one[c] for c in range(1, components + 1)] for one in by_row.values()])
    assert np.allclose(w.T @ w / n, np.eye(components), atol=1e-6) and np.allclose(w.mean(0), 0, atol=1e-6)


def test_whitening(spark):
    rng = np.random.default_rng(1)
    base = (rng.normal(size=(300, 12)) * np.arange(1, 13) / 10 + 3).tolist()
    odd = [None, [None] + base[0][1:], [float("nan")] * 12, [float("inf")] + base[0][1:], [-0.0] * 12, [0.0] * 12]
    check_whitening(spark, base + base[:50] * 3 + odd)
    check_whitening(spark, [[c * 1e5 for c in v] for v in base[:30]])


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<double>")
    assert {(r.n, r.deviation, r.whitened) for r in whitening.whiten(same, "vec_id", "embedding", 2).collect()} == {(1, 0, None)}
    assert whitening.whiten(same.limit(0), "vec_id", "embedding").count() == 0


def test_only_sets_with_close_sketches_are_compared(spark, monkeypatch):
    compared, confirm = [], candidates.confirm

    def counted(pairs, items, similar):
        compared.append((pairs.count(), items.count()))
        return confirm(pairs, items, similar)

    monkeypatch.setattr(candidates, "confirm", counted)
    quoted = [words(12, pair, 10**9) for pair in range(30)]
    texts = [f"{words(12, 100 + i, 10**9)} {quoted[i // 2]}" for i in range(60)]
    assert all(r.doc_id == r.component_id for r in ngram_join.linked_documents(frame(spark, texts), 4, 85).collect())
    assert compared and compared[0] == (0, 0)


def test_alignment_takes_few_texts_at_a_time(spark):
    vocabularies = (token_alignment.read(token_alignment.vocabulary_file(spark, p)) for p in token_alignment.default_vocabularies())
    taken = []
    texts = (taken.append(i) or words(200, i) for i in range(3000))
    next(token_alignment.align_texts(texts, token_alignment.Aligner(*vocabularies)))
    assert 200 * 4 * len(taken) < 1 << 19


def test_row_sums_of_links_looked_up_in_pieces(monkeypatch):
    monkeypatch.setattr(token_alignment, "SENT_LINKS", 4)
    known, best, n = np.array([2, 3, 5, 9]), np.array([True, False, True, False]), np.array([1 << 40, 10, 100, 1000])
    value = dict(zip(known.tolist(), zip(best.tolist(), n.tolist())))
    for lists in ([], [[]], [[], [2, 3, 3, 5], [], [9]], [[5] * 11, [], [2, 9], [3, 3, 5], []]):
        sums = token_alignment.row_sums(pa.array(lists, pa.list_(pa.int32())), known, (best, n))
        assert sums.T.tolist() == [[len(x), sum(value[i][0] for i in x), sum(value[i][1] for i in x)] for x in lists]


def test_row_sums_take_little_memory():
    known = np.arange(1000)
    links = pa.array(np.arange(1 << 23, dtype=np.int32) % 1000)
    rows = pa.ListArray.from_arrays(pa.array([0, 5, 1 << 23], pa.int32()), links)
    tracemalloc.start()
    try:
        sums = token_alignment.row_sums(rows, known, (known % 2 == 0, known))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sums[0].tolist() == [5, (1 << 23) - 5] and sums[2].sum() == (np.arange(1 << 23) % 1000).sum()
    assert peak < links.nbytes
