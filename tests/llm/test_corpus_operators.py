"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from knitgraph.llm.decontamination import benchmark_hits, contamination
from knitgraph.llm.language import identify_language, learn_dictionaries
from knitgraph.llm.quality import learn_quality, quality_score
from knitgraph.llm.secret_scan import KINDS, masked, secret_spans, written_spans
from knitgraph.llm.segmentation import PieceTrie, WordLattices, _segment, decode_pieces, piece_model_file, sample_segmentations
from knitgraph.llm.simhash import bucket_links, near_duplicates, near_links, text_fingerprint
from knitgraph.llm.token_files import WordEncoder, read_token_files, token_index, tokenizer_file, write_token_files
from knitgraph.llm.toxicity import forward_backward, learn_toxicity, tag_toxicity
from knitgraph.llm.url_templates import UrlRule, judge_urls
from knitgraph.llm.vector_search import top_k, usable, whole_numbers

ODD_TEXTS = [None, "", " \n ", "...", "a", "Ünï çödé 語 😀", "x" * 50_000, "one two " * 20_000, "same text", "same text"]
SYLLABLES = {"aa": ["the", "ing", "ther", "and", "wh", "ou"], "bb": ["ción", "que", "ado", "ll", "ez", "la"],
             "cc": ["ung", "sch", "keit", "ein", "ge", "zu"]}


def made_up_text(rnd: random.Random, language: str, words: int) -> str:
    return " ".join("".join(rnd.choices(SYLLABLES[language], k=rnd.randint(1, 3))) for _ in range(words))


def documents(spark, texts, **more):
    rows = [(i, t, *(column[i] for column in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *more]).replace("lang", "lang string"))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts beside columns whose names clash with those that operators make."""
    return documents(spark, ODD_TEXTS).withColumn("words", F.lit(1)).withColumn("fingerprint", F.lit("x")).withColumn("score", F.lit(0))


# ------------------------------------------------------------------ classifiers


def test_language_of_unseen_texts(spark, odd):
    rnd = random.Random(1)
    languages = [rnd.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(400)]
    docs = documents(spark, [made_up_text(rnd, lang, 40) for lang in languages], lang=languages)
    dictionaries = learn_dictionaries(docs.where("doc_id < 300"))
    assert list(dictionaries)[0] == "aa"
    found = docs.where("doc_id >= 300").select("lang", identify_language(F.col("text"), dictionaries).alias("r")).collect()
    assert sum(r.lang == r.r.best for r in found) >= 0.97 * len(found)
    rows = odd.select("text", identify_language(F.col("text"), dictionaries).alias("r")).collect()
    assert all((r.r.best == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.r.score <= 1 for r in rows)
    assert learn_dictionaries(docs.limit(0)) == {}
    assert {r[0].best for r in odd.select(identify_language(F.col("text"), {})).collect()} == {"und"}


def test_quality_from_positives_and_unlabelled_text(spark, odd):
    rnd = random.Random(2)
    good = [rnd.random() < 0.8 for _ in range(600)]
    texts = [made_up_text(rnd, "aa", 60) if g else "BUY!! " * rnd.randint(30, 80) for g in good]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 2], "doc_id long, quality int")
    model = learn_quality(docs.where("doc_id < 400"), labels.where("doc_id < 400"))
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality_score(F.col("text"), model)).collect()]
    assert np.mean([(s >= 0.5) == g for s, g in zip(scores[400:], good[400:])]) >= 0.97
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(F.col("text"), model)).collect())
    assert learn_quality(docs, labels.limit(0)) is None
    assert {r[0] for r in odd.select(quality_score(F.col("text"), None)).collect()} == {0.5}


def test_forward_backward_marginals_equal_enumeration():
    rnd = np.random.default_rng(3)
    odds, moves = rnd.uniform(0.1, 5, (1, 6)), rnd.uniform(0.2, 3, (2, 2))
    ahead, back = forward_backward(odds, moves)
    weight = np.zeros((6, 2))
    for tags in np.ndindex(*[2] * 6):
        w = np.prod([odds[0, t] ** tag for t, tag in enumerate(tags)]) * np.prod([moves[a, b] for a, b in zip(tags, tags[1:])])
        weight[np.arange(6), tags] += w
    assert np.allclose((ahead * back)[0], weight[:, 1] / weight[:, 0])


def test_toxic_words_are_found_with_their_offsets(spark, odd):
    rnd = random.Random(4)
    toxic = [rnd.random() < 0.3 for _ in range(500)]
    texts = [made_up_text(rnd, "aa", 50) + (" Zorgnut! " if bad else " ") + made_up_text(rnd, "bb", 50) for bad in toxic]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    tagger = learn_toxicity(docs.where("doc_id < 300"), labels.where("doc_id < 300"))
    rows = docs.where("doc_id >= 300").orderBy("doc_id").select("text", tag_toxicity(F.col("text"), tagger).alias("r")).collect()
    assert all((r.r.score >= 0.5) == bad for r, bad in zip(rows, toxic[300:]))
    assert {r.text[s.start:s.end] for r in rows for s in r.r.spans} == {"Zorgnut"}
    assert all(r[0].score < 0.5 and not r[0].spans for r in odd.select(tag_toxicity(F.col("text"), tagger)).collect())
    assert learn_toxicity(docs, labels.limit(0)) is None


# ------------------------------------------------------------------ vectors and fingerprints


def test_top_k_equals_brute_force(spark):
    rnd = np.random.default_rng(5)
    v = rnd.normal(0, 0.2, (900, 24)).round(2)
    v[100:160] = v[100]  # ties
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(7, v[7].tolist()), (2000, None), (2001, [float("nan")] * 24), (2002, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").where(usable(F.col("embedding")))
    table = table.select("vec_id", whole_numbers(F.col("embedding")).alias("v"), F.lit(1).alias("score"))
    got = top_k(table.where("vec_id % 100 = 0"), table, 10, block=6, queries_per_cell=4, candidates_per_cell=100).collect()
    whole = np.floor(1024 * v).astype(np.int64)
    want = []
    for q in range(0, 900, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert top_k(table.limit(0), table).count() == top_k(table, table.limit(0)).count() == 0
    huge = spark.createDataFrame([(0, [2 ** 62, 1]), (1, [2 ** 62, 5])], "vec_id long, v array<long>")
    assert top_k(huge, huge).first().score == 2 ** 63 - 1


def test_fingerprint_by_definition():
    import xxhash

    for text in ["A b  c\td", "one", "x y", "Éa b c d e", "w " * 70_000]:
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert text_fingerprint(text) % 2 ** 64 == want
    assert text_fingerprint(None) == text_fingerprint(" ") == 0


def _connected(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_links_connect_all_near_fingerprints(spark):
    rnd = random.Random(6)
    values = {rnd.getrandbits(64) for _ in range(300)}
    for seed in list(values)[:20]:  # clouds of near fingerprints, some linked only in steps
        for _ in range(25):
            seed ^= (1 << rnd.randrange(64)) | (1 << rnd.randrange(64)) if rnd.random() < 0.6 else 7 << rnd.randrange(60)
            values.add(seed)
    signed = sorted(v - 2 ** 64 if v >> 63 else v for v in values)
    near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % 2 ** 64).bit_count() <= 2]
    got = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2).collect()
    assert _connected(signed, near) == _connected(signed, map(tuple, got))
    assert bucket_links(np.array([5]), 2) == []


def test_near_duplicates_of_odd_texts(spark, odd):
    got = {r.doc_id: r.component_id for r in near_duplicates(odd).collect()}
    assert len(got) == len(ODD_TEXTS)
    assert got[0] == got[1] == got[2] == 0 and got[8] == got[9] == 8
    assert near_duplicates(odd.limit(0)).count() == 0


# ------------------------------------------------------------------ text scans


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_comparing_all_windows(spark, odd):
    rnd = random.Random(7)
    items = [made_up_text(rnd, "aa", n) for n in (40, 25, 10, 12, 4)] + ["word " * 14, "É Ab!", "", None]
    texts = [made_up_text(rnd, "aa", 30) for _ in range(60)] + ODD_TEXTS + ["word " * 40, "é ab É AB"]
    for i in range(0, 60, 2):
        words = items[i % 5].upper().split() if i % 4 else items[i % 5].split()
        start = rnd.randrange(max(1, len(words) - 12))
        texts[i] += "; " + ", ".join(words[start:start + rnd.randint(8, 14)]) + ". " + texts[i + 1]
    windows = collections.defaultdict(set)
    for item, text in enumerate(items):
        words = _words(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[at:at + size])].add(item)
    want = {}
    for doc, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if held := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= held
        want[doc] = (len(words), len(hit), sorted(map(str, found)))
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    docs = documents(spark, texts).withColumn("words", F.lit(0)).withColumn("size", F.lit(0))
    assert {r[0]: tuple(r[1:]) for r in contamination(docs, benchmark).collect()} == want
    assert benchmark_hits(docs, benchmark.limit(0), broadcast_rows=0).count() == 0


def test_secrets_in_known_formats_and_random_strings(spark, odd):
    access, digest = "AKIA" + "Q7" * 9, hashlib.sha1(b"x").hexdigest()
    generated = "9f8Kq2LmZx7TqW3vBn5RtY1a"
    texts = [f"é 😀 Password = 'abc123' then token:x1 and {access}, {digest}", f"key {generated} end",
             "secret=token:abcdefgh and /usr/local/lib/python3/dist-packages and ThisIsAVeryLongIdentifierName42", *ODD_TEXTS]
    docs = documents(spark, texts).withColumn("match", F.lit(0)).withColumn("kind", F.lit(0))
    found = secret_spans(docs).join(docs, "doc_id").select(
        "doc_id", written_spans(F.array_sort(F.concat("known", "random"))).alias("spans"),
        masked(F.col("text"), F.array_sort(F.concat("known", "random"))).alias("clean")).orderBy("doc_id").collect()
    patterns = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    for row, text in zip(found, texts, strict=True):
        spans = [(m.start(), KINDS.index(kind), m.end()) for kind, p in patterns.items() for m in re.finditer(p, text or "")
                 if (len(m[1]) >= 6 if kind == "assign" else len(m[0]) >= (20 if kind == "access" else 24))]
        known = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert ",".join(s for s in row.spans.split(",") if not s.startswith("random")) == known
    assert found[0].clean == "é 😀 [SECRET]' then token:x1 and [SECRET], [SECRET]"
    assert found[1].clean == "key [SECRET] end"
    assert [r.clean for r in found[2:]] == texts[2:]
    assert secret_spans(docs.limit(0)).count() == 0


@pytest.mark.parametrize("alphabet", ["A-Za-z0-9+/", "A-Za-z0-9", "A-Z2-7", "a-z0-9", "A-Z0-9"])
def test_most_generated_keys_are_found(spark, alphabet):
    """The keys are made up for the test; every text also holds nine written strings."""
    rnd, characters = random.Random(8), [c for c in map(chr, range(128)) if re.match(f"[{alphabet}]", c)]
    written = ("usr/local/lib/python3/dist-packages ThisIsAVeryLongIdentifierName42 MAX_NUMBER_OF_RETRIES_2 "
               "release-notes-2024-05-17-final Donaudampfschifffahrtsgesellschaft images/2023/11/header-large "
               "test_language_of_unseen_texts_3 org/apache/spark/sql/functions 2024-05-17T10-20-30-backup")
    lengths = [20, 24, 32, 40] * 100
    keys = ["".join(rnd.choices(characters, k=n)) for n in lengths]
    docs = documents(spark, [f"{written} {key}" for key in keys])
    found = {r.doc_id: [(s.start, s.end) for s in r.random] for r in secret_spans(docs).collect()}
    at = len(written) + 1
    for n, least in {20: 0.75, 24: 0.85, 32: 0.95, 40: 0.95}.items():
        assert np.mean([found[i] == [(at, at + n)] for i in range(len(keys)) if lengths[i] == n]) >= least


def test_urls_by_rule_and_by_template(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "ok.net", "/en/"), UrlRule("block", "a.com", "/de/"), UrlRule("block", "b.com", "/x/1")]
    urls = {"http://X.net/a?b": ("x.net", "/a", "net/", "block"), "https://www.OK.net/en/1#t": ("www.ok.net", "/en/1", "ok.net/en/", "allow"),
            "http://ok.net/de/": ("ok.net", "/de/", "net/", "block"), "http://notok.com/en/1": ("notok.com", "/en/1", None, "allow"),
            "http://a.com?q=http://b.net/": ("a.com", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "": ("", "", None, "allow"), "http://net": ("net", "", None, "allow"), "http://a.com/de": ("a.com", "/de", None, "allow"),
            "http://b.com/x/2": ("b.com", "/x/2", None, "block")}
    many = [f"http://a.com/de/{i}" for i in range(60)] + [f"http://a.com/en/{i}" for i in range(60)] + [f"http://b.com/x/{i}" for i in range(100, 160)]
    pages = spark.createDataFrame(list(enumerate([*urls, *many])), "page_id long, url string").withColumn("host", F.lit(1))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert [got[i][3] for i in range(len(urls), len(urls) + 120)] == ["block"] * 60 + ["allow"] * 60
    assert judge_urls(pages.limit(0), rules).count() == 0


# ------------------------------------------------------------------ tokens


def test_word_encoder_equals_the_tokenizer():
    encoder = WordEncoder(tokenizer_file())
    texts = [t or "" for t in ODD_TEXTS] + ["ΑΣ ς", "İstanbul K é", "a.b,c. x., \"hi\". don't we'll IT'S", " \t\r\x0b\x1c\x85 a　c", "日本語。, ok", "x1. 1."]
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(texts)] == [w.ids for w in want]


def test_token_files_round_trip(spark, odd):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_token_files(odd, path, tokenizer_file())
    stored = {r.doc_id: r.tokens for r in read_token_files(spark, path).collect()}
    ids = [i.ids + [1] for i in WordEncoder(tokenizer_file()).tokenizer.encode_batch([t or "" for t in ODD_TEXTS], add_special_tokens=False)]
    assert [stored[i] for i in range(len(ODD_TEXTS))] == ids
    want = [(i, sum(map(len, ids[:i])), len(own), zlib.crc32(np.array(own, "<u4").tobytes())) for i, own in enumerate(ids)]
    assert sorted(map(tuple, token_index(read_token_files(spark, path)).collect())) == want


def test_samples_follow_the_lattice_and_weigh_without_bias():
    trie = PieceTrie(piece_model_file())
    lattice = WordLattices(trie, ["▁hello"])

    def paths(place):
        if lattice.at_end[place]:
            return [((), 1.0)]
        edges = range(*lattice.edges_of[place:place + 2])
        return [((lattice.piece[e], *rest), lattice.chance[e] * p) for e in edges for rest, p in paths(lattice.stop[e])]

    chances = dict(paths(0))
    assert sum(chances.values()) == pytest.approx(1)
    first, totals = collections.Counter(), []
    for key in range(3000):
        rows = list(_segment(trie, [key], pa.array(["hello"]), 3, 5))
        assert len({tuple(r[2]) for r in rows}) == 3
        first[tuple(rows[0][2])] += 1
        totals.append(sum(np.exp(r[3] - r[4]) for r in rows))
    assert all(abs(first[pieces] / 3000 - p) < 0.04 for pieces, p in chances.items())
    assert np.mean(totals) == pytest.approx(1, abs=0.02)


def test_segmentation_of_a_part_of_a_batch():
    texts = ["one two", "", None, "größer als", "", "three"]
    batch, trie = pa.array(texts), PieceTrie(piece_model_file())
    for at, text in enumerate(texts):
        alone = [(r[1], r[2].tolist()) for r in _segment(trie, [at], pa.array([text], pa.string()), 2, 5)]
        part = _segment(trie, list(range(at, len(texts))), batch.slice(at), 2, 5)
        assert [(r[1], r[2].tolist()) for r in part if r[0] == 0] == alone


def test_segmentations_decode_to_the_text(spark, odd):
    rows = decode_pieces(sample_segmentations(odd, piece_model_file(), k=2), piece_model_file()).collect()
    assert all(r.restored for r in rows)
    assert {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    assert all(r.text == (ODD_TEXTS[r.doc_id] or "") for r in rows)
    assert all(r.log_inclusion <= 1e-9 for r in rows)
    again = sample_segmentations(odd.repartition(3), piece_model_file(), k=2).collect()
    assert sorted((r.doc_id, r.sample, r.pieces) for r in rows) == sorted((r.doc_id, r.sample, r.pieces) for r in again)
