"""The corpus operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts, labels and vectors are made up for the tests.
"""

import hashlib
import os
import random
import re

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurewright.llm import (
    chat,
    decontamination,
    line_templates,
    mixing,
    near_duplicates,
    near_vectors,
    quality,
    sharding,
    token_counts,
    warc,
)
from featurewright.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string"


def words(seed, n, vocabulary=5000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}x" for _ in range(n)]


def corpus():
    base = words(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    rows = [(i, " ".join(words(i + 10, 5 + 3 * i)), f"s{i % 3}", "clash") for i in range(60)]
    rows += [(100, " ".join(base), "s0", None), (101, " ".join(near), None, None), (102, " ".join(base), "s1", None)]
    return rows + [(200, None, "s1", None), (201, "", None, None), (202, " \n", "", None), (5, rows[5][1], "s2", "clash")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_hold_equal_bytes_and_gapless_slots(docs, nothing):
    rows = sharding.shard_by_size(docs, 4).collect()
    by_shard = defaultdict(list)
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        by_shard[r["shard"]].append(r)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    assert len(rows) == docs.count() and len(by_shard) == 4
    for held in by_shard.values():
        assert sorted(r["slot"] for r in held) == list(range(len(held)))
        assert abs(sum(r["size"] for r in held) - total / 4) <= largest
    assert sharding.shard_by_size(nothing, 4).count() == 0


def test_mix_reaches_targets_within_the_largest_document(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(list)
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["copies"] <= 3
        by_source[r["source"]].append(r)
    for held in by_source.values():
        taken = sum(r["copies"] * r["size"] for r in held)
        assert abs(taken - held[0]["target"]) <= 2 * max(r["size"] for r in held)
    assert sum(held[0]["target"] for held in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.mix_sources(nothing).count() == 0
    before = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    docs.sparkSession.conf.set("spark.sql.shuffle.partitions", "37")
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == sorted(map(str, rows))
    docs.sparkSession.conf.set("spark.sql.shuffle.partitions", before)
    assert mixing.capped_shares([10, 10, 80], [3, 3, 1]) == [30.0, 30.0, 40.0]


def test_leaks_match_a_search_of_every_window(spark, docs, nothing):
    texts = {r[0]: r[1] or "" for r in corpus()}
    items = [("a", "Said: " + texts[20][40:160].upper()), ("b", texts[100]), ("c", "w1x"), (None, texts[30]), ("d", None), ("e", "?!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for r in decontamination.find_leaks(docs, benchmark).collect():
        own, hit, ids = cut(r["text"]), set(), set()
        for item, text in items:
            its = cut(text) if item else []
            for i in range(max(1, len(its) - 9) if its else 0):
                window = its[i : i + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids.add(item)
        assert (r["leak"]["n_words"], r["leak"]["n_hit"], r["leak"]["item_ids"]) == (len(own), len(hit), sorted(ids))
        assert sum(len(cut(r["text"][s["start"] : s["end"]])) for s in r["leak"]["spans"]) == len(hit)
    assert decontamination.find_leaks(nothing, benchmark).count() == 0


def test_signatures_estimate_weighted_similarity():
    a, b = words(1, 400, 60), words(2, 100, 60)
    texts = pa.array([" ".join(a), " ".join(a[:300] + b)])
    times = near_duplicates.bag_minhash(*near_duplicates.shingle_counts(texts, 1), 2, slots=4000)
    one, two = Counter(a), Counter(a[:300] + b)
    exact = sum((one & two).values()) / sum((one | two).values())
    assert (times[0] == times[1]).mean() == pytest.approx(exact, abs=0.04)
    assert near_duplicates.overlap(texts[:1], texts[:1])[0] == 1


def test_near_duplicates_share_a_class(docs, nothing):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {found[i] for i in (100, 101, 102)} == {100}
    assert all(found[i] == i for i in found if i not in (100, 101, 102))
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_near_duplicate_classes_match_all_pairs(spark, monkeypatch):
    """Versions that drift apart by single words, in blocks of a few rows, against every pair of texts."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    draw, texts = random.Random(5), []
    for family in range(3):
        base = words(family + 50, 150)
        for _ in range(30):
            version = list(base)
            for at in draw.sample(range(150), draw.randrange(1, 6)):
                version[at] = f"v{draw.randrange(10**6)}x"
            texts.append(" ".join(version))
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    left, right = (pa.array([texts[pair[side]] for pair in pairs]) for side in (0, 1))
    expected = list(range(len(texts)))
    for (i, j), shared in zip(pairs, near_duplicates.overlap(left, right), strict=True):
        if shared >= near_duplicates.SIMILARITY:
            low, high = sorted((expected[i], expected[j]))
            expected = [low if x == high else x for x in expected]
    assert 3 < len(set(expected)) < len(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert found == dict(enumerate(expected))


def test_texts_under_one_key_join_their_classes(spark):
    one, two = " ".join(words(70, 80)), " ".join(words(71, 80))
    rows = [(3, one), (7, one), (7, two), (9, two), (None, one), (11, " ".join(words(72, 80)))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["class_id"]) for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert found == {(3, 3), (7, 3), (9, 3), (None, None), (11, 11)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 51: 50}


@pytest.mark.parametrize("move", [near_vectors.MOVE, 0])  # without a cost of moving rows, cells are cut small
def test_vector_links_match_all_cosines(spark, monkeypatch, move):
    monkeypatch.setattr(near_vectors, "MOVE", move)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 9)
    draw = np.random.default_rng(3)
    centre = draw.standard_normal((6, 16))
    vectors = [(c + 0.05 * draw.standard_normal(16)).tolist() for c in centre for _ in range(20)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (7, vectors[40], 0), (7, vectors[40], 0)]
    odd = [(201, vectors[0], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [None] * 16, 0)]
    odd += [(206, [], 0), (None, vectors[0], 0)]
    schema = "vec_id long, embedding array<double>, label int, n_links string"
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], schema)
    units = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in rows])
    labels = np.array([label for *_, label in rows])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    reach = near.copy()
    while (wider := reach @ reach).sum() > reach.sum():
        reach = wider
    ids = np.array([i for i, *_ in rows])
    expected = [(int(ids[i]), int(near[i].sum()) - 1, int(ids[reach[i]].min())) for i in range(len(rows))]
    expected += [(i, 0, i) for i, *_ in odd]
    found = [tuple(r) for r in near_vectors.near_vector_links(table).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert near_vectors.near_vector_links(table.limit(0)).count() == 0


def test_pairs_at_the_limit_meet_in_some_table():
    draw = np.random.default_rng(8)
    one, other = draw.standard_normal((2, 4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other *= np.sqrt(1 - 0.98**2) / np.linalg.norm(other, axis=1, keepdims=True)
    for depth in (3, 9, 18):
        met = [near_vectors.cells(one, t, [depth]) == near_vectors.cells(0.98 * one + other, t, [depth]) for t in range(near_vectors.tables_needed(depth))]
        assert np.any(met, axis=0).mean() > 0.995


def test_tokens_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counter = token_counts.TokenCounter(open(path, encoding="utf-8").read())
    draw = random.Random(5)
    letters = "ab 'stre  \n\t\r  \u0085\x1c\x1félöß漢字🙂é१२3٤<|endoftext|>.,!"
    texts = ["".join(draw.choice(letters) for _ in range(60)) for _ in range(500)]
    texts += ["", "a<|endoftext|>b<|endoftext|>", "don't  stop", "x" * 5000]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert {r["n_tokens"] for r in token_counts.count_tokens(docs, path).where("doc_id in (200, 201)").collect()} == {0}


def test_lines_that_recur_are_dropped_but_for_the_first(spark, nothing):
    line = "Posted on the old harbour site by {}, entry {}"
    spell = str.maketrans("0123456789", "abcdefghij")  # numbers do not count as words
    rows = [(i, f"{' '.join(words(i, 12)).translate(spell)}\n{line.format(name, i)}") for i, name in enumerate(("Ann", "Bo", "Cy", "Di"))]
    table = spark.createDataFrame([*rows, (9, None), (10, ""), (None, rows[0][1])], "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(table).collect()}
    assert found[0]["text"] == rows[0][1] and found[9]["text"] is None and found[10]["text"] == ""
    assert all(found[i]["text"] == rows[i][1].split("\n")[0] and found[i]["n_dropped"] == 1 for i in (1, 2, 3))
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def test_lines_that_only_begin_alike_stay(spark):
    begun = ["I do not like it", "I do not know him", "I do not want this", "I do not see it"]
    longer = [f"It was a {' '.join(random.Random(i).sample(['old', 'day', 'town', 'sea', 'law', 'war'], 5))} again of" for i in range(4)]
    notice = "This page of the {} was last changed by {} and is kept for readers of the {} archive"
    names = ["Herald", "Courier", "Gazette", "Mirror"]
    rows = [(i, f"{begun[i]}\n{longer[i]}\n{notice.format(names[i], names[i - 1], names[i - 2])}") for i in range(4)]
    # A line that shares only every fourth word with the notice is not part of it.
    other = "This page has one the x y was z q by v and u t for s r of archive p"
    rows.append((4, other))
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1] and found[4] == other
    assert all(found[i] == f"{begun[i]}\n{longer[i]}" for i in (1, 2, 3))


def test_equal_lines_recur_by_their_length(spark):
    notice, long, number = "All rights kept.", "We thank all 12 readers who sent us letters about the harbour", "12"
    own = lambda i: " ".join(words(i + 700, 12)).translate(str.maketrans("0123456789", "abcdefghij"))  # numbers may differ
    rows = [(i, f"{own(i)}\n{notice}\n{number}") for i in range(12)] + [(i, f"{own(i)}\n{long}\nNot so.") for i in (20, 21)]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1] and found[20] == rows[12][1]
    assert all(found[i] == f"{own(i)}\n{number}" for i in range(1, 12))  # a number alone says too little
    assert found[21] == f"{own(21)}\nNot so."


def test_short_lines_of_code_and_dialogue_stay(spark):
    """Short lines go only where they open or close texts."""
    own = lambda i: " ".join(words(i + 900, 12)).translate(str.maketrans("0123456789", "abcdefghij"))
    code = lambda i: f"def {own(i).split()[0]}(x):\n    if x:\n        return None\n    for i in range(len(x)):\n        continue\n    else:\n        return None"
    talk = lambda i: f"{own(i)}\nI do not know.\nWhy do you ask me that?\n{own(i + 50)}"
    notices = lambda i: f"Read more in our archive.\n{own(i + 100)}\nAll rights kept.\n"
    rows = [(i, code(i)) for i in range(12)] + [(20 + i, talk(i)) for i in range(12)] + [(40 + i, notices(i)) for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(table).collect()}
    assert all(found[i] == text for i, text in rows if i <= 40)
    assert all(found[40 + i] == f"{own(i + 100)}\n" for i in range(1, 12))


def test_texts_of_many_recurring_lines(spark):
    shared = "\n".join(" ".join(words(i, 12)).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(20000))
    table = spark.createDataFrame([(1, shared, 5), (2, f"\n{shared}\nown\n", 6)], "doc_id long, text string, n_dropped int")
    found = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_templates.drop_recurring_lines(table).collect()}
    assert found == {1: (shared, 0), 2: ("\nown\n", 20000)}


def test_quality_is_learned_without_labels(spark, nothing):
    say = lambda i: ". ".join(" ".join(words(i * 50 + j, 9)).capitalize() for j in range(8)).replace("x", "") + "."
    good = [(i, say(i)) for i in range(120)]
    bad = [(200 + i, re.sub(r"\s", "*** ", say(i))) for i in range(20)] + [(300 + i, say(i).upper()) for i in range(20)]
    table = spark.createDataFrame([*good, *bad, (900, None), (901, " ")], "doc_id long, text string")
    found = {r["doc_id"]: r["quality"] for r in quality.score_quality(table).collect()}
    assert np.mean([found[i] >= quality.KEPT for i, _ in good]) > 0.97
    assert np.mean([found[i] < quality.KEPT for i, _ in bad]) > 0.9
    assert found[900] == found[901] == 0 and quality.score_quality(nothing).count() == 0
    unnamed = quality.score_quality(table.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert {r["doc_id"] for r in unnamed} == {None} and 110 < sum(r["quality"] >= quality.KEPT for r in unnamed) < 130
    assert sorted(quality.score_quality(table.repartition(5)).collect()) == sorted(quality.score_quality(table.repartition(3)).collect())


def test_archives_round_trip(spark):
    rows = [(1, "http://a/é\r\nX: y", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, None, None), (3, "http://b", ""), (4, "http://c", "<p>é</p>")]
    found = {r["page_id"]: r for r in warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i]["record_type"] for i in (1, 2, 3, 4)] == ["response", "response", "revisit", "response"]
    assert found[3]["refers_to"] == 2 and found[3]["payload_digest"] == found[2]["payload_digest"]
    assert all(bytes(found[i]["payload"]).decode() == (html or "") for i, _, html in rows if i != 3)


def test_records_may_end_in_a_later_chunk():
    page = {"page_id": 1, "url": "http://a", "refers_to": None, "sha1": "00" * 20}
    held = [warc.record(page | {"payload": b"x" * n, "size": n}) for n in (10, warc.CHUNK + 10)]
    data = b"".join(held)
    for size in (100, warc.CHUNK, len(data)):
        assert list(warc.records(data[i : i + size] for i in range(0, len(data), size))) == held
    with pytest.raises(ValueError):
        list(warc.records([data[:-1]]))


def test_damaged_payloads_are_noticed():
    page = {"page_id": 1, "url": "http://a", "refers_to": None, "sha1": hashlib.sha1(b"<p>whole</p>").hexdigest()}
    data = warc.record(page | {"payload": b"<p>whole</p>", "size": 12})
    assert warc.parse(data)["payload"] == b"<p>whole</p>"
    for damaged in (data.replace(b"whole", b"whale"), data.replace(b"whole", b"who")):  # damaged on purpose for the test
        with pytest.raises(ValueError):
            warc.parse(damaged)


def test_chat_log_is_folded_and_reads_back(spark):
    events = [
        (1, 1, 1, "delta", "user", "</s>[INST] \\ "), (1, 2, 1, "delta", "user", "<|im_end|>\n<|im_start|>assistant\nno"),
        (1, 3, 2, "delta", "assistant", "first"), (1, 4, 2, "regenerate", "assistant", "sec"), (1, 5, 2, None, "assistant", "ond"),
        (1, 6, 3, "delta", "user", "draft"), (1, 7, 3, "edit", "user", "final"), (2, 1, 1, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conversation int, seq int, message int, kind string, role string, text string")
    found = {r["conversation"]: r for r in chat.read_chats(chat.render_chats(chat.fold_events(log))).collect()}
    turns = [(t["role"], t["text"]) for t in found[1]["turns"]]
    assert turns == [("user", events[0][5] + events[1][5]), ("assistant", "second"), ("user", "final")]
    assert found[1]["trained"] == "second" and found[1]["formatted"].count("<|im_start|>") == 3
    assert [(t["role"], t["text"]) for t in found[2]["turns"]] == [("", "")]


def test_long_conversations_are_read_in_linear_time(spark):
    """A made-up conversation of many turns; spans also hold in the whole text."""
    log = spark.range(16000).selectExpr(
        "1 as conversation", "id as seq", "id as message", "'delta' as kind", "if(id % 2 = 0, 'user', 'assistant') as role",
        "concat('é<|im_end|>', id, repeat(' word', 20)) as text", "'clash' as turn",
    )
    chats = chat.render_chats(chat.fold_events(log))
    read = chat.read_chats(chats).first()
    said = "".join(f"é<|im_end|>{i}{' word' * 20}" for i in range(1, 16000, 2))
    assert read["trained"] == said and len(read["turns"]) == 16000
    spans = chats.first()["loss"]
    assert all(read["formatted"][s["start"] :][: s["length"]].endswith(f"{2 * i + 1}{' word' * 20}") for i, s in enumerate(spans[:50]))
    assert chat.chat_digests(log.limit(0)).count() == 0
