"""Each training-data operator on small rows made up for the test, against a plain version."""

import os
import re
import time
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gwasframe.llm import (decontamination, html_text, language, line_dedup, packing, personal_data, sharding,
                           simhash, toxicity, vector_search)
from gwasframe.llm.storage import keep

# Invented texts with the odd cases: missing, empty, blank, repeated and very long ones.
LONG = " ".join(f"word{i % 977}x{i % 31}" for i in range(30_000))
TEXTS = [None, "", " \n\t", "one", "one two", "The quick brown fox jumps over the lazy dog again",
         "the QUICK brown fox jumps over the lazy dog again", "ünïcode – größe 😀 text", "a  b\n\nc ", LONG, LONG + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts under two ids each, in a table whose other columns carry the operators' own names."""
    rows = [(i, t, "en", i, "x") for i, t in enumerate(TEXTS + TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rank long, tokens string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_simhash_groups_match_all_pairs(docs, nothing):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in enumerate(TEXTS + TEXTS)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    component = dict(zip(prints, prints))
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: r.component_id for i, r in got.items()} == component
    assert simhash.near_duplicate_groups(nothing).count() == 0
    assert simhash.one_per_group(docs).count() == len(set(component.values()))


def test_trie_finds_every_link_of_a_dense_group(spark, monkeypatch):
    """Fingerprints a few bits from one centre, dealt out again because nodes are held small."""
    monkeypatch.setattr(simhash, "NODE_ROWS", 20)
    rng = np.random.default_rng(0)
    prints = {0x123456789ABCDEF0 ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), False)) for _ in range(300)}
    prints = sorted(prints | {int(x) for x in rng.integers(0, 2**63, 200)})
    rows = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "rep long, fingerprint long")
    edges = [(r.high, r.low) for r in simhash.fingerprint_links(rows).collect()]

    def groups(pairs):
        parent = list(range(len(prints)))
        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i
        for a, b in pairs:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
        return [root(i) for i in parent]

    close = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert close and groups(edges) == groups(close)


def test_packing_round_trip(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(packing.token_pieces(docs)).collect()
    for i, text in enumerate(TEXTS + TEXTS):
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for r in pieces for x in np.frombuffer(r.tokens, "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 2048 for r in pieces[1:])
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) == -(-sum(r.length for r in packed) // 2048)
    assert packing.pack(packing.token_pieces(nothing)).count() == 0


def test_packed_sequences_join_tokens_in_order(docs):
    packed = packing.pack(packing.token_pieces(docs)).cache()
    joined = {r.sequence_id: r.tokens for r in packing.packed_sequences(packed).collect()}
    for r in packed.collect():
        assert joined[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.tokens


def test_repeated_lines_match_all_pairs(spark, nothing):
    words = [f"w{i}" for i in range(60)]
    near = [*words[:30], "other", *words[31:]]
    texts = [" ".join(words), "short line", " ".join(words).upper() + "\nshort line", " ".join(near), None, "",
             " ".join(words[:20]), "a b c d e\na b c d e\na b c d f", " ".join(reversed(words))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = [(i, n, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}) for i, t in enumerate(texts)
             for n, line in enumerate((t or "").split("\n")) if (w := line.lower().split())]
    expected = {(i, n) for at, (i, n, s) in enumerate(lines) if any(len(s & e) >= 0.8 * len(s | e) for _, _, e in lines[:at])}
    assert expected == {(2, 0), (2, 1), (3, 0), (7, 1)}
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(rows).collect()} == expected
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(rows).collect()}
    assert 2 not in kept and 3 not in kept and kept[4] is None and kept[7] == "a b c d e\na b c d f"
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_repeated_lines_of_few_words_match_all_pairs(spark):
    # Few words make many runs that begin and end alike; some lines are changed copies of earlier ones.
    random, lines = Random(3), []
    for _ in range(150):
        line = list(random.choice(lines)) if lines and random.random() < 0.6 else random.choices("abcd", k=random.randint(5, 60))
        line[random.randrange(len(line))] = random.choice("abcd")
        lines.append(line)
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in lines]
    expected = {i for i, s in enumerate(sets) if any(len(s & e) >= 0.8 * len(s | e) for e in sets[:i])}
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(rows).collect()} == expected and 20 < len(expected) < 130


def test_counts_of_many_tokens_take_little_room_in_the_plan(spark):
    rows = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(40_000)))], "doc_id long, text string")
    assert len(line_dedup._rarity(line_dedup._lines(rows, "doc_id", "text"))) < 4 * line_dedup.COUNTERS


def test_long_text_of_one_repeated_line(spark):
    short = [f"short {i}" for i in range(20_000)]
    text = "\n".join(f"the same five words again\n{line}" for line in short)
    rows = spark.createDataFrame([(1, text, 7, "x")], "doc_id long, text string, n_chars int, line string")
    kept = line_dedup.without_repeated_lines(rows).first()
    assert kept.text.split("\n") == ["the same five words again"] + short
    assert (kept.n_chars, kept.line) == (len(kept.text), "x")


def test_unlike_lines_are_told_apart_before_their_sets_are_compared(spark, monkeypatch):
    # Two thirds of the shingles of any two of these lines are the same: many, but too few.
    words = [f"w{i}" for i in range(44)]
    rows = [(n, " ".join(words[:2] + [f"a{n}"] + words[3:20] + [f"b{n}"] + words[21:])) for n in range(80)]
    kept = []
    monkeypatch.setattr(line_dedup, "keep", lambda df, label, *a, **k: kept.append((label, keep(df, label, *a, **k))) or kept[-1][1])
    assert line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(df.count() for label, df in kept if label == "pairs") < 80


def test_copied_document_goes_with_its_short_lines(spark):
    text = "A title\n\nthe first of the long lines\n \t\n你好世界\nthe end"
    rows = spark.createDataFrame([(1, text), (2, text), (3, "the end\nof it"), (4, "\n")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(rows).collect()}
    assert kept == {1: text, 3: "of it", 4: "\n"}


def test_personal_data_and_learned_pattern(spark, nothing):
    # All addresses and numbers are made up for the test.
    texts = [f"You can reach me at user{i}@mail.example today" for i in range(6)]
    texts += ["You can reach me at pager-77120 today", "invoice pager-77120 and 4539 5787 6362 1486", "1.2.3.4.5 300.1.1.1",
              "+1 (476) 555-5473, a@b.c_d@e.f", None, "", "7" * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    assert [s.value for s in got[0].email] == ["user0@mail.example"]
    assert [(s.start, s.end, s.value) for s in got[6].id] == [(20, 31, "pager-77120")]
    assert [s.value for s in got[7].card] == ["4539 5787 6362 1486"] and not got[7].id
    assert [s.value for s in got[8].ip] == ["1.2.3.4"]
    assert [s.value for s in got[9].email] == ["a@b.c", "_d@e.f"] and len(got[9].phone) == 1
    assert not any(len(got[i][k]) for i in (10, 11, 12) for k in personal_data.FORMATS)
    assert personal_data.find_personal_data(nothing).count() == 0


def test_revealed_identifiers_support_further_patterns(spark):
    """One pattern introduces addresses and pagers, another only these pagers, and a third one more pager."""
    # All addresses and numbers are made up for the test.
    pagers = [f"pager-7712{i}" for i in range(6)]
    texts = [f"reach me at {x} today" for x in [*(f"user{i}@mail.example" for i in range(30)), *pagers]]
    texts += [f"the bleeper number {x} rings" for x in [*pagers, "pager-99999"]] + ["see page pager-88888 there"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.doc_id: [s.value for s in r.id] for r in personal_data.find_personal_data(rows).collect()}
    assert [got[i] for i in range(30, 43)] == [[x] for x in [*pagers, *pagers, "pager-99999"]] and got[43] == []


def test_repeated_query_has_each_neighbour_once(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(1, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, queries string")
    got = vector_search.nearest_vectors(table.where("vec_id = 1").union(table.where("vec_id = 1")), table, 5).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(k, 9 - k, 10.0 - k) for k in range(1, 6)]
    assert vector_search.nearest_vectors(table.where("false"), table, 5).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.standard_normal(32).tolist() for i in range(400)}
    vectors |= {400: vectors[7], 401: [0.0] * 32, 402: None, 403: [float("nan")] * 32, 404: [1.0, 2.0], 405: [None] + [1.0] * 31}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vector_search.nearest_vectors(table.where("vec_id % 20 = 0"), table, 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    usable = range(401)
    found = 0
    for q in range(0, 401, 20):
        score = {i: float(np.dot(vectors[i], vectors[q])) for i in usable if i != q}
        best = sorted(score, key=lambda i: (-round(score[i], 12), i))[:10]
        found += len(set(best) & set(got[q]))
    assert set(got) == set(range(0, 401, 20)) and found >= 0.99 * 10 * len(got)


def test_nearest_vectors_with_ties_repeated_ids_and_unlike_lengths(spark):
    """Scores and their order are those of a plain search, also for rows without id and ids that come twice."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 24)) * 10.0 ** rng.integers(-4, 4, (600, 1))
    vectors[100:160] = vectors[np.argmax(np.linalg.norm(vectors, axis=1))]  # more equal ones than are asked for
    ids = [None if i % 50 == 7 else i // 2 if i >= 500 else i for i in range(600)]
    table = spark.createDataFrame(list(zip(ids, vectors.tolist())), "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vector_search.nearest_vectors(table.where("vec_id % 30 = 0"), table, 15).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    asked = {q: min(v.tolist() for i, v in zip(ids, vectors) if i == q) for q in ids if q is not None and q % 30 == 0}
    plain = {q: sorted((-(v * np.array(x)).sum(), i) for i, v in zip(ids, vectors) if i not in (None, q))[:15] for q, x in asked.items()}
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for _, i in best] for q, best in plain.items()}
    assert all(score == pytest.approx(-best[0]) for q in got for (_, score), best in zip(got[q], plain[q]))


def test_codes_of_short_vectors_estimate_closely():
    """Else the bound leaves most vectors in the running and each has to be compared exactly."""
    vectors = np.random.default_rng(5).standard_normal((500, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rotation = vector_search.Rotations()[16]
    codes, norms, aligned = vector_search.encode(vectors, rotation)
    signs = np.unpackbits(codes, axis=1, count=rotation.shape[1]) * 2.0 - 1
    estimates = vectors @ rotation @ (signs * (norms / aligned / np.sqrt(rotation.shape[1]))[:, None]).T
    assert np.abs(estimates - vectors @ vectors.T).max() < 0.3


def test_shards_are_even_and_hold_every_row_once(spark, nothing):
    rows = [(i, "the same text" if i % 3 == 0 else f"text {i}") for i in range(1000)] + [(1000, None), (1000, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    sizes = Counter(r.shard for r in got)
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert len({(r.shard, r.slot) for r in got}) == len(rows) and all(r.slot < sizes[r.shard] for r in got)
    assert all(r.text_crc32 == zlib.crc32((dict(rows)[r.doc_id] or "").encode()) for r in got)
    assert sharding.assign_shards(nothing, 7).count() == 0


def test_one_more_shard_moves_few_rows():
    counts = {p: 5 for p in range(1 << sharding.RING_BITS)}
    def home(shards):
        return {(p, r): s for p, first, n, s, _ in sharding.plan_shards(counts, shards, slack=0.25) for r in range(first, first + n)}
    before, after = home(20), home(21)
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)


def test_byte_network_gradients():
    """Backpropagation through time against differences of the loss."""
    network = language.ByteNetwork(["a", "b"], seed=5)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    words, truth = [b"hello", b"abc", b"z"], np.array([0, 1, 1])

    def loss():
        ahead, back, lengths = network._aligned(words)
        where = network._positions(lengths)
        p = network._label(network._run("forward", ahead, lengths), network._run("backward", back, lengths), where)
        return -np.log(p[np.arange(len(p)), truth[where[0]]]).mean()

    gradients = network.gradients(words, truth)
    for name, at in (("forward gates", (2, 3)), ("backward candidate", (1, 4)), ("forward input", (ord("l"), 7)),
                     ("backward output", (0, 1)), ("bias", (1,))):
        network.weights[name][at] += 1e-2
        up = loss()
        network.weights[name][at] -= 2e-2
        down = loss()
        network.weights[name][at] += 1e-2
        assert np.isclose(gradients[name][at], (up - down) / 2e-2, rtol=0.02, atol=1e-5), name


def test_languages_held_out(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    got = language.document_languages(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    right, n = got.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * n
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 – !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, language.ByteNetwork(["en", "de"])).collect()} == {"und"}
    assert language.train(docs.where("false")) is None


def test_contamination_maps_back_to_the_text(spark, nothing):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "Über uns"), (1, item)], "item_id long, text string")
    text = "ä: " + re.sub(" ", " -- ", item.upper()) + " tail"
    rows = spark.createDataFrame([(0, text), (1, "alpha beta gamma"), (2, None), (3, "Über: uns!")], "doc_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(rows, benchmark).collect()}
    assert (got[0].n_words, got[0].n_hit, got[0]["items"]) == (13, 11, ["1"])
    assert text[got[0].spans[0].start:got[0].spans[0].end] == text[3:-5]
    assert got[1].n_hit == 0 and got[2].n_words == 0 and got[3]["items"] == ["3"]
    assert decontamination.contamination(nothing, benchmark).count() == 0


def test_contamination_matches_plain_windows_in_every_script(spark):
    """Random texts of few words, whose bytes include those that are white space in Latin-1."""
    rng = np.random.default_rng(4)
    words = ["voilà", "tout", "Å", "Россия", "хлеб", "你好", "àà", "the", "a1"]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(0, 30, 60)] + ["x" * 50_000 + " voilà tout"]
    items = [(i, " ".join(rng.choice(words, n))) for i, n in enumerate([1, 2, 3, 4, 5, 6, 0])] + [(7, "voilà tout")]
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = [plain.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)) for t in texts]
    expected = {}
    for doc, text in enumerate(split):
        hit, found = set(), set()
        for item, item_text in items:
            w = plain.findall(item_text)
            for k in range(max(1, len(w) - 2) if w else 0):
                at = [i for i in range(len(text)) if text[i:i + len(w[k:k + 3])] == w[k:k + 3]]
                hit |= {i + j for i in at for j in range(len(w[k:k + 3]))}
                found |= {str(item)} if at else set()
        expected[doc] = (len(text), len(hit), sorted(found))
    rows = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, items array<int>")
    got = decontamination.contamination(rows, spark.createDataFrame(items, "item_id long, text string"), window=3).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected and expected[60][1] == 2


def test_large_benchmark_is_checked_in_parts(spark, monkeypatch):
    """Windows of one item and of several, dealt to automata of few windows, find what a single one finds."""
    words = [f"w{i}" for i in range(40)]
    items = [(10, " ".join(words[:25])), (2, " ".join(words[12:])), (3, "short one"), (4, " ".join(words[:25]))]
    texts = [" ".join(["é", *words, "tail", "short", "one", "short", "one"]), " ".join(words[5:16]), "nothing", None]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = spark.createDataFrame([(i % 4, texts[i % 4]) for i in range(8)], "doc_id long, text string")
    whole = sorted(map(repr, decontamination.contamination(rows, benchmark).collect()))
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 400)
    assert len(list(decontamination.benchmark_windows(items))) > 3
    assert sorted(map(repr, decontamination.contamination(rows, benchmark).collect())) == whole
    assert "n_hit=44, items=['10', '2', '3', '4']" in whole[0]


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title></head><body><nav><a>Home page of all</a></nav><div class='ad'>Buy this now</div>"
            "<article><h1>A &amp; B</h1><p><b>First  line<br>goes on</b>.</p><script>x('</p>')</script><p>Second one here</p>"
            "</article><footer>Some words at the end of it all</footer></body></html>")
    weights = html_text.learn_weights([page] * 3)
    expected = "A & B\nFirst line goes on.\nSecond one here"
    assert html_text.main_text(page, weights) == expected
    assert html_text.main_text(re.sub("</?article>", "", page), weights) == expected  # no help from the mark
    assert [html_text.main_text(p, weights) for p in (None, "", "<p></p>")] == ["", "", ""]


def test_short_article_wins_over_longer_surroundings():
    page = ("<html><body><div class='wrap'><div class='ad'>Buy <div>one</div> of these many things now</div><article><h1>{}</h1>"
            "<p>{}</article></div><footer>Some words at the end of it all</footer></body></html>")
    short = page.format("Rain", "It rained.")
    weights = html_text.learn_weights([page.format("A long day", "It began early and it ended very late at night."), short])
    for p in (short, re.sub("</?article>", "", short)):
        assert html_text.main_text(p, weights) == "Rain\nIt rained."
    unclosed = "<p>Rain fell all day<footer>on all of us"  # keeps its words
    assert html_text.main_text(unclosed, weights) == "Rain fell all day\non all of us"


@pytest.mark.parametrize("start", ["<a ", "<a", "<a x='", "<!", '<a "<a" ', "</p ", "<script>", "<div class=ad>", "<!-- <a "])
def test_unclosed_tags_take_linear_time(start):
    began = time.perf_counter()
    html_text.main_text(start * 100_000, {"div.ad": html_text.NEVER})
    assert time.perf_counter() - began < 10


def test_page_texts_of_odd_rows(spark):
    page = "<html><body><article><h1>Rain</h1><p>It rained &amp; rained.</article><footer>All the words of a footer</footer></body></html>"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (None, None, page, None), (2, "u", None, "x"), (3, None, "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract(pages, html_text.train(pages)).collect()
    text = "Rain\nIt rained & rained."
    assert sorted(got, key=str) == sorted([(1, "u", text), (1, "u", text), (None, None, text), (2, "u", ""), (3, None, "")], key=str)
    none = pages.limit(0)
    assert html_text.train(none) == {} and html_text.extract(none, {}).count() == 0


def test_toxic_sentence_is_located(spark):
    # Labels and the stand-in for an insult are made up for the test.
    train = [(f"fine day number{i}. you are a friend today. all is well", 0) for i in range(60)]
    train += [(f"fine day number{i}. you are a grumbit today. all is well", 1) for i in range(60)]
    model = toxicity.ToxicityModel.fit(train)
    long = spark.createDataFrame([(0, "The day is fine. " * 20_000), (1, "The day is fine. " * 20_000 + "Grumbit you are.")], "doc_id long, text string")
    clean, toxic = toxicity.score(long, model).orderBy("doc_id").collect()
    assert clean.score < 0.3 and toxic.score > 0.7 and len(toxic.sentences) == 1
    text = "All is well. Such a Grumbit! Fine day."
    rows = spark.createDataFrame([(0, text), (1, "all is well here. fine day"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score(rows, model).collect()}
    assert got[0].score > 0.7 > 0.3 > got[1].score and got[2].score == got[3].score == 0
    assert [text[s.start:s.end].strip() for s in got[0].sentences] == ["Such a Grumbit"]


def test_toxicity_is_learned_from_texts_of_any_length(spark):
    """Long toxic documents, and more telling words than a hundred; labels and words are made up for the test."""
    words = [f"{chr(97 + i // 26)}{chr(97 + i % 26)}zzle{i}" for i in range(150)]
    texts = [(3 * i, "all is well here. " * (600 if i % 40 == 0 else 9) + f"you {w}. the end") for i, w in enumerate(words * 12)]
    texts += [(3 * i + 1, "all is well here. " * (600 if i % 40 == 0 else 9) + "you there. the end") for i in range(1800)]
    docs = spark.createDataFrame(texts + [(None, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    model = toxicity.train(docs, labels)
    assert len(model.weights) > 100
    got = toxicity.score(docs.where("doc_id < 450"), model).selectExpr("doc_id % 3 = 0 AS toxic", "score >= 0.7 AS found").collect()
    assert sum(r.toxic == r.found for r in got) >= 0.9 * len(got)
    empty = toxicity.train(docs.where("false"), labels)
    assert toxicity.score(docs, empty).where("score >= 0.7").count() == 0
