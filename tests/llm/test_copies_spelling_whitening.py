"""Equal texts, spelling variants and whitening against brute force; all rows are made up for the tests."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from featurewright.llm import exact_copies, spelling, whitening

DOCS = "doc_id long, text string, kept string, recipe long"


def long_text(seed, n=40_000):
    return " ".join(map(str, np.random.default_rng(seed).integers(0, 10**9, n // 10)))


def expected_groups(rows):
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(key)
    found = Counter()
    for text, keys in groups.items():
        keep = min((k for k in keys if k is not None), default=None)
        for i, key in enumerate(sorted(keys, key=lambda k: (k is None, k))):
            found[key, keep, len(keys), i == 0, sha256(text.encode()).hexdigest()] += 1
    return found


@pytest.mark.parametrize("name_bytes", [8, 1])
def test_equal_texts_match_brute_force(spark, name_bytes):
    """With names of one byte, most names clash and pieces are told apart by their content."""
    base = long_text(1)
    texts = [base, base.replace(" ", "\n\t", 50), base[:-1], base[1:], base + " ", "ß " * 9000, "a" * 50_000, "a" * 50_001]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts * 2 + [long_text(s, 9000) for s in range(2, 40)])]
    rows += [(None, base, None, None), (None, "alone", None, 2), (None, "alone", None, 2), (3, texts[3], None, None)]
    rows += [(90, None, None, None), (91, "", "", 0), (92, " ", "", 0), (93, "\v \r\n", "", 0)]
    found = exact_copies.equal_texts(spark.createDataFrame(rows, DOCS), name_bytes=name_bytes)
    assert Counter(map(tuple, found.collect())) == expected_groups(rows)


def test_no_documents_have_no_groups(spark):
    assert exact_copies.equal_texts(spark.createDataFrame([], DOCS)).collect() == []


def test_many_equal_rows_are_written_out_in_full(spark):
    rows = spark.range(10_000).selectExpr("cast(null as long) as doc_id", "'same' as text")
    found = exact_copies.equal_texts(rows)
    assert found.count() == 10_000 and found.where("kept").count() == 1


def test_borders_do_not_depend_on_how_much_is_hashed_at_once(monkeypatch):
    text = long_text(7).encode()
    whole = exact_copies.pieces(text)
    monkeypatch.setattr(exact_copies, "STRETCH", 1000)
    assert exact_copies.pieces(text) == whole and b"".join(whole) == text and len(whole) > 5


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_forms(counts, dominance=10):
    form, near = {}, {}
    for word in counts:
        partners = sorted((w for w in counts if w != word and one_edit(w, word)), key=lambda w: (-counts[w], w))
        near[word] = len(partners)
        form[word] = partners[0] if partners and counts[partners[0]] >= dominance * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], near[word], counts.get(form[word])))
    return rows


@pytest.mark.parametrize("block_words", [4096, 3])
def test_spelling_forms_match_brute_force(spark, block_words):
    """With blocks of three words, every group of candidates is cut and its blocks meet."""
    draw = np.random.default_rng(3)
    spelt = {"".join(draw.choice(list("abé"), draw.integers(1, 9))) for _ in range(500)}
    spelt |= {"z" * n for n in range(1, 12)} | {"q" * 3000, "q" * 3001, "q" * 1500 + "r" + "q" * 1499}
    counts = {w: int(10 ** draw.integers(0, 5)) for w in sorted(spelt)}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n long, near string")
    found = spelling.spelling_forms(words, block_words=block_words).collect()
    expected = expected_forms(counts)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(r["root"] not in (r["word"], r["form"]) for r in found)


def test_words_of_documents_are_counted_and_led_back(spark):
    rows = [(1, "Similarity, similarity; SIMILARITY! " * 10, None, None), (2, "similarty similarty short 12", "x", 1)]
    rows += [(None, "similarity", None, None), (3, None, None, None), (4, "", None, None)]
    found = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(rows, DOCS)).collect()}
    assert set(found) == {"similarity", "similarty"}
    assert tuple(found["similarty"]) == ("similarty", "similarity", "similarity", 2, 1, 31)
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).collect() == []


VECTORS = "vec_id long, embedding array<float>, component string"


def test_whitening_matches_a_plain_decomposition(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0]).astype(np.float32).tolist()
    rows = [(i, v, "clash") for i, v in enumerate(vectors)] + [(900, vectors[0], None), (None, vectors[1], None)]
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")], [1.0, 2.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=4).toPandas()
    kept = [(k, np.floor(np.float64(v) * 64)) for k, v, _ in rows if k is None or k < 1000]
    grid = np.stack([v for _, v in kept])
    fit = np.unique(grid, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 4 * len(kept) and set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-9
    assert sorted(found.deviation[found.component == 1]) == sorted(((len(fit) * grid - fit.sum(0)) ** 2).sum(1))
    for c in range(4):
        one = found[(found.component == c + 1) & (found.vec_id < 300)].sort_values("vec_id")
        expected = (grid[:300] - fit.mean(0)) @ axes[:, c] / np.sqrt(values[c])
        assert np.allclose(one.whitened * np.sign(one.whitened.iloc[0]), expected * np.sign(expected[0]), atol=1e-9)
        assert np.allclose(one.explained, values[c] / values.sum(), rtol=1e-12)


def test_directions_without_variance_have_no_component(spark):
    rows = [(i, [float(i), 0.0, 7.0], None) for i in range(5)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS))
    assert {r["component"] for r in found.collect()} == {1}
    assert whitening.whiten(spark.createDataFrame(rows[:1], VECTORS)).collect() == []
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).collect() == []


def test_repeated_roots_get_upright_components(spark):
    corners = [[float(x), float(y), float(z)] for x in (0, 1) for y in (0, 1) for z in (0, 1)]
    found = whitening.whiten(spark.createDataFrame([(i, v, None) for i, v in enumerate(corners)], VECTORS)).collect()
    assert len(found) == 24 and found[0]["identity_error"] < 1e-12


def test_polynomial_of_a_matrix_with_known_roots(spark):
    draw = np.random.default_rng(1)
    basis = draw.integers(-9, 9, (5, 3))
    matrix = (basis @ basis.T).astype(object) * 10**12  # rank 3
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found[0] == found[1] == 0 and found[5] == 1 and found[4] == -int(np.trace(matrix))
    roots = [r / 2**whitening.ROOT_BITS for r in whitening.largest_roots(found, 5)]
    assert np.allclose(roots, np.linalg.eigvalsh((basis @ basis.T).astype(float))[::-1][:3] * 1e12)
    assert whitening.largest_roots([-6, 11, -6, 1], 3) == [r << whitening.ROOT_BITS for r in (3, 2, 1)]
    assert whitening.largest_roots([-4, 8, -5, 1], 3) == [r << whitening.ROOT_BITS for r in (2, 2, 1)]
