"""Each corpus operator against a plain computation, on small rows with odd cases."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendlens.llm import components, line_templates, mixing, near_texts, near_vectors, passages, revisits, shards, token_files, toxicity
from sendlens.llm.scratch import Scratch
from sendlens.sources.workspace import file_sizes

DOCS = "doc_id long, text string, source string, shard string"
SPACES = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: nulls, blanks, copies, near copies and one very long text."""
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdeé"), 3))
    base = [word() for _ in range(60)]
    rows = [(i, " ".join(word() for _ in range(rng.integers(1, 80))), f"s{i % 4}", "x") for i in range(60)]
    for i in range(60, 110):
        near = list(base)
        near[rng.integers(60)] = word()
        rows.append((i, " ".join(near), "s0", "y"))
    rows += [(110, None, None, None), (111, "", "s1", "x"), (112, " \n ", None, "x"), (113, "Ab  ab", "s1", "x"), (114, "ab\tAB", "s1", "x")]
    rows += [(200 + i, " ".join(base), "s0", "x") for i in range(30)]
    rows += [(300, " ".join(word() for _ in range(30_000)), "s2", "x"), (None, "no id", "s3", "x"), (5, "a second row of one id", "s1", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def _find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def _smallest_linked(nodes, links):
    parent = {n: n for n in nodes}
    for a, b in links:
        a, b = _find(parent, a), _find(parent, b)
        parent[max(a, b)] = min(a, b)
    return {n: _find(parent, n) for n in nodes}


def test_components_match_union_find(spark):
    rng = np.random.default_rng(2)
    edges = [tuple(map(int, e)) for e in rng.integers(0, 200, (150, 2))]
    found = components.connected_components(spark.createDataFrame(edges + [(7, None)], "a long, b long")).collect()
    expected = _smallest_linked(range(200), edges)
    assert {r.id: r.component_id for r in found} == {n: c for n, c in expected.items() if any(n in e for e in edges if e[0] != e[1])}


@pytest.mark.parametrize("list_size, percent", [(64, 90), (4, 90), (4, 80)])
def test_near_texts_match_all_pairs(docs, list_size, percent):
    members, edges = near_texts.near_text_links(docs, 3, percent, list_size=list_size, part_rows=20)
    groups = {r.id: r.component_id for r in components.connected_components(edges).collect()}
    found = {r.doc_id: groups.get(r.id, r.id) for r in members.collect() if r.doc_id is not None and r.n}
    sets = []
    for row in docs.where("doc_id is not null").collect():
        words = re.findall(SPACES, re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets.append((row.doc_id, {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()))
    links = [(a, b) for (a, x), (b, y) in combinations(sets, 2) if x and y and 100 * len(x & y) >= percent * len(x | y)]
    expected = _smallest_linked({d for d, _ in sets}, links)
    assert found == {d: expected[d] for d, s in sets if s}


def test_shingles_of_a_few_texts_count_as_frequent(spark):
    """Made-up texts: four of ten thousand share their words."""
    words = F.when(F.col("id") < 4, F.lit("some shared words")).otherwise(F.concat_ws(" ", *[F.concat(F.lit(c), "id") for c in "abc"]))
    assert len(near_texts.frequent_shingles(spark.range(0, 10_000, 1, 1).select(words.alias("text")), 3)) == 1


def test_near_texts_store_less_than_the_texts(spark, monkeypatch):
    """Made-up texts: random words, each text with a near copy."""
    rng, rows, stored, write = np.random.default_rng(5), [], [], Scratch.write
    for i in range(0, 400, 2):
        words = [f"{w:x}" for w in rng.integers(0, 1 << 16, 400)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-1]))]

    def measured(self, df):
        table = write(self, df)
        stored.append(sum(file_sizes(spark, table.scratch_path).values()))
        return table

    monkeypatch.setattr(Scratch, "write", measured)
    groups = near_texts.near_text_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert all(r.component_id == r.doc_id // 2 * 2 for r in groups.collect())
    assert max(stored) < sum(len(text) for _, text in rows) / 4


def test_one_near_copy_stays(docs):
    kept = near_texts.keep_one_of_each(docs.union(docs.where("doc_id in (60, 110)")), 3, 80)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 60 in ids and not any(200 <= (i or 0) < 230 for i in ids) and None in ids and 110 in ids
    assert [ids.count(i) for i in (5, 60, 110)] == [1, 1, 1]


def test_long_lines_of_a_few_documents_go(spark):
    """Made-up texts: a passage and a short line in three texts, and a text with near copies."""
    rng = np.random.default_rng(5)
    line = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    passage, own, copied = line(50), [line(30) for _ in range(3)], [line(12) for _ in range(6)]
    rows = [(i, f"{text}\n{passage}\nab cd") for i, text in enumerate(own)]
    rows += [(10 + i, "\n".join([*copied[:i], copied[i] + " " + line(1), *copied[i + 1 :]])) for i in range(5)]
    rows += [(20 + i, "\n".join(copied)) for i in range(3)] + [(30, passage + " and more"), (None, passage), (31, None)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {i: (f"{text}\nab cd", 1) for i, text in enumerate(own)} | {None: ("", 1)}
    assert len(found) == len(rows)
    assert {r.doc_id: (r.text, r.dropped_lines) for r in found} == {i: (t, 0) for i, t in rows} | expected


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 20))
    x = np.vstack([rng.normal(size=(150, 20)), np.repeat(centres, 15, axis=0) + rng.normal(0, 0.2, (180, 20)), centres[:2]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 20), (902, [float("nan")] * 20), (903, [1.0, None]), (904, [])]
    links, edges = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_rows=40)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = np.triu(unit @ unit.T >= 0.95, 1)
    assert {r.vec_id: r.links for r in links.collect()} == {i: n for i, n in enumerate((close | close.T).sum(axis=1).tolist()) if n}
    groups = {r.id: r.component_id for r in components.connected_components(edges).collect()}
    expected = _smallest_linked(range(len(x)), np.argwhere(close).tolist())
    assert {i: groups.get(i, i) for i in range(len(x))} == expected


def test_pairs_in_range_of_one_block_match_all_pairs():
    """Many rows, so that they are sorted by signs; a crowd of copies; rows on the borders at 0."""
    rng = np.random.default_rng(4)
    here = np.vstack([rng.normal(0, 0.125, (5000, 8)), np.full((1500, 8), 0.01), np.zeros((2, 8)), -np.eye(8) * 0.1])
    pairs = [np.stack(p) for p in near_vectors.BlockRange(0.95, 8, 0).in_range(here)]
    found = np.concatenate(pairs, axis=1)
    codes = np.sort(found[0] * len(here) + found[1])
    apart = (here**2).sum(axis=1)[:, None] + (here**2).sum(axis=1) - 2 * here @ here.T
    left, right = np.nonzero(np.triu(apart <= 0.1 / 8 + near_vectors.SLACK, 1))
    assert (codes == np.sort(left * len(here) + right)).all()


def test_shards_are_even_and_gapless(docs):
    placed = shards.balanced_shards(docs, 6, F.octet_length("text"), shards.copies_together()).collect()
    assert len(placed) == docs.count() and set(placed[0].asDict()) == {*DOCS.replace(",", "").split()[::2], "slot"}
    sizes, slots = Counter(), {}
    for row in placed:
        sizes[row.shard] += len((row.text or "").encode())
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(len((r.text or "").encode()) for r in placed)
    assert max(sizes.values()) <= sum(sizes.values()) / 6 + longest


def test_mix_meets_its_targets(docs):
    queue = mixing.fair_queue(docs, mixing.word_count()).collect()
    assert len(queue) == docs.count()
    words = lambda t: len(re.findall(SPACES, t or ""))
    assert all(r.size == words(r.text) and 0 <= r.copies <= 3 for r in queue)
    targets = {r.source: r.target for r in queue}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in queue))
    for source, target in targets.items():
        own = [r for r in queue if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)
    mixed = mixing.mixed(docs, mixing.word_count())
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in queue)


@pytest.mark.parametrize("window", [3, 10])
def test_passages_match_a_plain_search(spark, docs, window):
    texts = [r.text for r in docs.where("doc_id in (3, 60)").orderBy("doc_id").collect()]
    items = [("b", texts[0][5:90]), ("a", texts[1].upper()[:60]), ("short", "Ab!"), ("none", None), ("blank", "...")]
    phrases = passages.Phrases([i for i, _ in items], [t for _, t in items], window)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = [(i, w[k : k + window]) for i, w in ((i, split(t)) for i, t in items) if w for k in range(max(len(w) - window, 0) + 1)]
    expected = []
    for row in docs.collect():
        words, hit, found = split(row.text), set(), set()
        for item, phrase in wanted:
            for k in range(len(words) - len(phrase) + 1):
                if words[k : k + len(phrase)] == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found.add(item)
        expected.append((str(row.doc_id), len(words), len(hit), sorted(found)))
    hits = passages.search_index(passages.build_index(docs), phrases).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, list(r["items"])) for r in hits) == sorted(expected)


def test_words_near_each_other_are_found():
    lists = {1: np.array([0, 10, 20]), 2: np.array([2, 11, 40])}
    assert passages.find_phrase(lists, [1, 2]).tolist() == [10]
    assert passages.find_phrase(lists, [1, 2], slop=1).tolist() == [0, 9, 10]
    assert passages.find_phrase(lists, [1, 3]).tolist() == []


def test_packed_numbers_come_back():
    rng = np.random.default_rng(4)
    counts = np.array([0, 1, 5, 0, 4, 1000])
    numbers = (2 ** rng.uniform(0, 32, counts.sum())).astype(np.uint32)
    control, _, data, _ = token_files.pack(numbers, counts)
    assert (token_files.unpack(control, data, counts) == numbers).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_token_files_hold_the_tokenizers_ids(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, scratch, end_id=2)
    found = token_files.token_digests(spark, scratch).collect()
    encode = token_files.Tokenizer.from_file(path).encode
    ids = [(r.doc_id, encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()]
    expected = sorted((str(d), len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, i in ids)
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == expected
    ordered = sorted(found, key=lambda r: r.start)
    assert [r.start for r in ordered] == np.cumsum([0] + [r.n_tokens for r in ordered[:-1]]).tolist()
    keys = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert keys == sorted(keys)


def test_matcher_finds_terms_one_edit_away():
    matcher = toxicity.Matcher.build(["rascal", "oaf", "knav*"])
    one_edit = lambda w, t: any(
        w in (t[:i] + t[i + 1 :], t[:i] + c + t[i:], t[:i] + c + t[i + 1 :]) for i in range(len(t) + 1) for c in "abclrsxy"
    )
    for word in ["rascal", "rscal", "rascall", "rxscal", "rasca", "rsacl", "oaf", "oa", "knavery", "knxvery", "RÁSCAL", "xyz"]:
        kinds = matcher.find(np.frombuffer(word.encode("utf-32-le"), "<u4"))[2].tolist()
        plain = "".join(map(toxicity._fold, word))
        exact = plain in ("rascal", "oaf") or plain.startswith("knav")
        assert kinds == ([1] if exact else [2] if one_edit(plain, "rascal") else []), word


def test_misspelt_words_match_beside_their_stem():
    matcher = toxicity.Matcher.build(["rascal", "rasc*", "oaf", "oafish"])
    kinds = lambda w: matcher.find(np.frombuffer(w.encode("utf-32-le"), "<u4"))[2].tolist()
    found = {w: kinds(w) for w in ["rascal", "rascality", "xascal", "xascality", "xasc", "oa", "oafsh"]}
    assert found == {"rascal": [1], "rascality": [1], "xascal": [2], "xascality": [], "xasc": [], "oa": [], "oafsh": [2]}


def test_stems_join_words_only_if_they_tell(spark):
    """Made-up texts: 'rascal' has harmless relatives, 'knave' has inflections."""
    toxic = [f"rascal w{i}" for i in range(60)] + ["rascoon"] + [f"knave w{i}" for i in range(40)] + [f"knavish{'abcdefghij'[i % 10]} w{i}" for i in range(40)]
    clean = [f"w{i} plain" for i in range(1000)] + ["rascoon"] * 2
    terms = toxicity.learn_terms(*[spark.createDataFrame([(t,) for t in texts], "text string") for texts in (toxic, clean)])
    assert {"rascal", "knave"} <= set(terms) and "rasc*" not in terms
    assert any(t.endswith("*") and "knavishly".startswith(t[:-1]) for t in terms)


def test_rare_terms_are_learnt_from_different_texts(spark):
    """Made-up texts: two rare terms, one of them short, and copies of one text."""
    toxic = [f"rascal w{i}" for i in range(1500)] + [f"{t} v{i}" for t in ("knave", "oaf") for i in range(12)] + ["copied"] * 40
    clean = [f"w{i} plain" for i in range(3000)]
    terms = toxicity.learn_terms(*[spark.createDataFrame([(t,) for t in texts], "text string") for texts in (toxic, clean)])
    assert {"rascal", "knave", "oaf"} <= set(terms) and "copied" not in terms


def test_revisits_take_the_latest_earlier_body(spark):
    """The crawl records are made up for the test."""
    rows = [
        (1, "response", "http://A.org:80/p?b=1&a=2#x", 10, {"ETag": '"1"', "Content-Type": "t"}, "old"),
        (2, "response", "http://a.org/p?a=2&b=1", 20, {"ETag": '"2"'}, "new"),
        (3, "revisit", "http://a.org/p?a=2&b=1", 15, {"etag": 'W/"1"', "Age": "5", "content-type": "u"}, None),
        (4, "revisit", "http://a.org/p?a=2&b=1", 20, {"etag": '"2"'}, None),
        (5, "revisit", "http://a.org/p?a=2&b=1", 30, {"etag": '"2"'}, None),
        (6, "revisit", "http://a.org/p?a=2&b=1", 31, {}, None),
        (7, "revisit", "http://b.org", 31, {"etag": '"2"'}, None),
        (8, "revisit", None, 31, None, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, type string, url string, at long, headers map<string,string>, body string")
    records = records.withColumn("date", F.timestamp_seconds("at"))
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    states = {1: "full", 2: "full", 3: "resolved", 4: "changed", 5: "resolved", 6: "unproven", 7: "missing", 8: "missing"}
    assert {i: r.resolution for i, r in found.items()} == states
    assert found[3].body == "old" and found[5].body == "new" and found[3].source_id == 1
    assert found[3].headers == {"etag": 'W/"1"', "age": "5", "content-type": "t"}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert shards.balanced_shards(none, 3, F.octet_length("text"), shards.copies_together()).count() == 0
    assert mixing.mixed(none, mixing.word_count()).count() == 0
    assert near_texts.near_text_groups(none).count() == 0
    assert passages.search_index(passages.build_index(none), passages.Phrases([], [], 10)).count() == 0
