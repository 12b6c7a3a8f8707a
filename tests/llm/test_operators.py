"""Each operator against a brute-force version, an exact round trip, or cases made up for the test."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import hamming_index, html_text, language, mixing, pieces, queries, secrets, url_rules
from tripmart.llm.components import connected_components
from tripmart.llm.line_dedup import remove_repeated_lines
from tripmart.llm.near_duplicates import Similarity, find_near_duplicates
from tripmart.llm.quality import judge_documents
from tripmart.llm.text import count_words

SCHEMA = "doc_id long, text string, source string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ra", "do", "pel", "g")]


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_secrets_match_the_patterns(spark, empty):
    # All credentials here are made up for the test.
    random_key = "q9Zt4LmX2vB7nRc5Ks8WdY1h"
    texts = [
        f"password = 'hunter2secret' and AKIA{'Q7'*8} x",
        "token:abc api_key=1234567 " + "0af9" * 8,
        f"é🙂 see {random_key} there",
        "id 123e4567-e89b-12d3-a456-426614174000 is fine",
        "",
        None,
    ]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(0, texts[0], "s")]
    out = secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.known_secrets] for r in out}
    assert len(out) == 7 and found[4] == found[5] == []
    assert found[0] == [("assign", "password = 'hunter2secret"), ("access", f"AKIA{'Q7'*8}")]
    assert found[1] == [("assign", "api_key=1234567"), ("hex", "0af9" * 8)]
    other = {r.doc_id: [r.text[s.start : s.end] for s in r.random_strings] for r in out}
    assert len(other[2]) == 1 and other[2][0] in random_key and not other[3] and not other[0]
    assert secrets.find_secrets(empty).count() == 0


def test_keys_joined_to_harmless_text_are_found(spark):
    # All keys and addresses here are made up for the test.
    key = "q9Zt4LmX2vB7nRc5Ks8WdY1h"
    joined = [f"https://chat.test.com/services/T01AB2/B02CD3/{key}", f"sample_key={key}", f"{key}/sample", f"com/a/b/{key.lower()}"]
    harmless = [
        "see com/blog/2024/how-to-train-your-dragon-in-10-days",
        "usr/lib/python3/dist-packages/x86_64-linux-gnu",
        "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
        "sample_data_set_2024_version_17",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    ]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(joined + harmless)], SCHEMA)
    rows = sorted(secrets.find_secrets(docs).collect(), key=lambda r: r.doc_id)
    spans = [[r.text[s.start : s.end] for s in r.random_strings] for r in rows]
    assert all(len(x) == 1 and key[2:22].lower() in x[0].lower() for x in spans[:4]), spans
    assert spans[4:] == [[]] * 5


def test_entropy_of_the_window_is_exact(spark):
    text = "aabbccddeeffgghhiijj0123456789xyz"
    width, bits = 8, 2.9

    def entropy(w):
        return -sum(w.count(c) / len(w) * np.log2(w.count(c) / len(w)) for c in set(w))

    hot = [i for i in range(len(text) - width + 1) if entropy(text[i : i + width]) >= bits]
    got = spark.range(1).select(secrets.random_part(F.lit(text), width, F.lit(bits)).alias("x")).first().x
    assert (got["first"], got["last"]) == (hot[0], hot[-1] + width)


def test_listed_url_rules_and_mined_ones(spark):
    listed = (url_rules.ListedRule("allow", "org", "/"), url_rules.ListedRule("block", "a.org", "/es/"))
    urls = ["http://x.A.org/es/1?q", "http://xa.org/es/1", "https://spam.net/win/9", "https://good.net/win/9", "a.org/es/", None]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, host string")
    train = [(["host:spam", "host:net"], True)] * 8 + [(["host:good", "host:net"], False)] * 12
    rules = url_rules.mine_rules(spark.createDataFrame(train, "tokens array<string>, bad boolean"), 2, 0.9)
    out = {r.page_id: r for r in url_rules.judge_urls(pages, listed, rules).collect()}
    assert [out[i].verdict for i in range(6)] == ["block", "allow", "block", "allow", "allow", "allow"]
    assert [out[i].rule for i in range(4)] == ["a.org/es/", "org/", None, None]
    assert (out[0].host, out[0].path, out[4].host, out[5].path) == ("x.a.org", "/es/1", "", "")


@pytest.mark.parametrize("others", [100, 20_000])
def test_a_bad_host_is_blocked_in_a_table_of_any_size(spark, tmp_path, others):
    # Made up for the test: 25 bad pages of one host, 15 of another, and good ones elsewhere.
    n = F.col("id")
    host = F.when(n < 25, "bad.net").when(n < 40, "few.info").otherwise("good.edu")
    pages = spark.range(others + 40).select(n.alias("page_id"), F.concat(F.lit("http://"), host, F.lit("/"), n).alias("url"))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    labels = spark.range(others + 40).select(n.alias("doc_id"), F.lit(1).alias("quality"), (n < 40).cast("int").alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    blocked = queries.page_verdicts(spark, str(tmp_path)).where("verdict = 'block'").groupBy("host").count().collect()
    assert [tuple(r) for r in blocked] == [("bad.net", 25)]


def test_main_text_of_an_unseen_layout(spark):
    page = """<html><body><div class="top-menu"><a href=1>One</a> <a href=2>Two</a></div><div class="post-content">
    <h1>Title</h1><p>A paragraph &amp; more of the\n story, long enough to read.<p>Then <b>bold</b> words<br>follow.
    </div><div class="sidebar"><p>Some text at the side, long enough to look real.</p></div>
    <div id="comments"><p>I like this article very much, thank you for it.</p></div><script>var a = "<p>";</script>"""
    model = html_text.train(html_text.LABELLED_PAGES)
    want = "Title\nA paragraph & more of the story, long enough to read.\nThen bold words follow."
    pages = spark.createDataFrame([(page,), ("",), (None,), ("no markup",)], "html string")
    got = [r[0] for r in pages.select(html_text.extract_text(spark, F.col("html"), model)).collect()]
    assert got == [want, "", "", "no markup"]


@pytest.mark.parametrize(
    "page",
    [
        "<!doctype html><html><head><meta charset=utf-8><title>T</title><p>One</p><p>Two</p>",
        "<body><div><button>Menu</div><p>One</p><p>Two</p></body>",
        "<body><button>Menu<p>One</p><p>Two</p></body>",
        "<body><div><select><option>A<option>B</div><p>One</p><div><noscript><img src=x></div><p>Two</p>",
        "<head><title>T</title></head><body><p>One</p><button><div>Go</div> now</button><svg><title>x</title></svg><p>Two",
    ],
)
def test_text_after_an_unclosed_hidden_element_stays(page):
    blocks = sorted((b for n in html_text.parse(page) for b in n.blocks), key=lambda b: b[0])
    assert [t for _, parts in blocks if (t := "".join(parts).strip())] == ["One", "Two"]


def test_messages_give_exact_marginals():
    model = html_text.train(html_text.LABELLED_PAGES)
    nodes = html_text.parse("<div class=post><p>Some words here</p></div><div class=menu><a href=x>x</a></div>")
    weight = [[sum(model.features.get(f, (0, 0, 0))[s] for f in html_text._features(n)) for s in (0, 1, 2)] for n in nodes]
    total, content = 0.0, np.zeros(len(nodes))
    for states in itertools.product((0, 1, 2), repeat=len(nodes)):
        if states[0] == html_text.FRAME:
            links = sum(model.child[states[n.parent]][s] for n, s in zip(nodes[1:], states[1:]))
            p = np.exp(links + sum(weight[i][s] for i, s in enumerate(states) if i))
            total += p
            content += p * (np.array(states) == html_text.CONTENT)
    assert np.allclose(html_text.marginals(nodes, model), content / total, atol=1e-6)


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    codes = hamming_index.fit_codes(vectors, "v", bits=64)
    out = hamming_index.search(vectors.where("id % 20 = 0"), vectors, codes, "id", "v", 5).toPandas()
    exact = x[::20] @ x.T
    exact[np.arange(30), np.arange(0, 600, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, row in enumerate(exact) for i in np.argsort(-row)[:5]}
    assert len(out) == 150 and len(want & set(zip(out.query_id, out.id))) >= 0.9 * len(want)
    assert np.allclose(out.score, [x[q] @ x[i] for q, i in zip(out.query_id, out.id)])
    none = vectors.limit(0)
    assert hamming_index.search(none, none, hamming_index.fit_codes(none, "v"), "id", "v", 5).count() == 0


def test_hamming_index_misses_nothing_within_its_radius():
    codes = np.random.default_rng(2).integers(0, 256, (500, 4), dtype=np.uint8)
    index = hamming_index._Index(codes)
    apart = np.bitwise_count(codes ^ codes[7]).sum(axis=1)
    for radius in (0, 3, 9, 14, 32):
        assert index.within(codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_near_duplicates_match_brute_force(spark, empty):
    texts = []
    for group in range(6):
        base = _prose(group, 60).split()
        for copy in range(8):
            changed = list(base)
            for k in range(copy % 5):
                changed[(copy * 11 + k * 7) % 60] = f"new{copy}{k}"
            texts.append(" ".join(changed))
    texts += ["", None, "one two", "One  TWO", "same text here", " ".join(_prose(0, 60).upper().split())]
    how, sets = Similarity(3, 60), []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and both * 100 >= 60 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(None, "one two", "s")], SCHEMA)
    out = find_near_duplicates(docs, how).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in out if r.doc_id is not None} == {
        i: (g, len(sets[i])) for i, g in enumerate(group)
    }
    assert [r.kept for r in out if r.doc_id is None] == [True] and find_near_duplicates(empty).count() == 0


def test_a_document_delivered_twice_stays_once(spark):
    rows = [(1, _prose(1, 30), "s")] * 2 + [(2, _prose(1, 30), "s"), (3, "", "b"), (3, "", "a"), (None, "x", "s"), (None, "x", "s")]
    out = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(((r.doc_id or 0, r.source) for r in out)) == [(0, "s"), (0, "s"), (1, "s"), (3, "a")]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(3, 90), (90, 3), (5, 5)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 10 for i in range(10, 41)}, 3: 3, 90: 3}


def test_repeated_lines_go_and_the_first_stays(spark, empty):
    line = "A line that is long enough to compare."
    texts = [
        f"{line}\n\nfirst", line.replace("long", "lung") + "\nsecond", line[:-1] + "\nshort", f"first\nfirst\n{line}x",
        "shart\nsecond", None, "", line.replace("line", "mime"),
    ]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = [texts[0], "second", "short", "", "shart", None, "", texts[7]]
    assert [out[i].text for i in range(8)] == want
    assert [out[i].n_removed for i in range(8)] == [0, 1, 1, 3, 1, 0, 0, 0]
    assert remove_repeated_lines(empty).count() == 0


def test_pieces_restore_every_text(spark):
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello world.", "  a \n\n\tb ", "▁ mark", "漢字 🙂 \0", "", None, "x" * 5000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    coded = docs.withColumn("ids", pieces.encode(spark, F.col("text"), vocabulary))
    rows = coded.withColumn("back", pieces.decode(spark, F.col("ids"), vocabulary)).collect()
    assert [r.back for r in rows] == texts and rows[4].ids == [] and rows[5].ids is None


def test_best_pieces_match_all_cuts():
    known = [("▁", 0, -3.0), ("a", 1, -3.0), ("b", 2, -3.5), ("ab", 3, -4.0), ("▁a", 4, -4.5), ("bab", 5, -5.0)]
    encoder, score = pieces.Encoder(pieces.Vocabulary(known, list(range(100, 356)))), {n: s for _, n, s in known}
    by_text = {p: n for p, n, _ in known}

    def cuts(rest):
        if not rest:
            yield []
        for n in range(1, len(rest) + 1):
            if rest[:n] in by_text:
                yield from ([by_text[rest[:n]], *more] for more in cuts(rest[n:]))

    for text in ("ab", "abab", "babab", "aabb"):
        best = max(sum(score[i] for i in c) for c in cuts("▁" + text))
        assert sum(score[i] for i in encoder.encode(text, {})) == pytest.approx(best)


def test_quality_measures(spark, empty):
    phrase = "one two three four five six seven eight nine"
    texts = [_prose(1, 50) + " the of and", f"{phrase} x {phrase}", "a b\na b\n \n# $", "", None]
    out = judge_documents(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA))
    rows = {r.doc_id: r for r in out.collect()}
    assert [rows[i].n_words for i in range(5)] == [53, 19, 6, 0, 0]
    assert [rows[i].n_repeat_words for i in range(5)] == [0, 18, 0, 0, 0]
    assert (rows[2].n_dup_lines, rows[2].n_symbols, rows[2].word_chars) == (1, 2, 6)
    assert [rows[i].kept for i in range(5)] == [True, False, False, False, False]
    assert judge_documents(empty).count() == 0


def test_long_clean_text_is_kept(spark):
    # Made up for the test: 3,000 different words, and a stop word after every fifth.
    text = " ".join(f"word{i}" + (" the" if i % 5 == 0 else "") for i in range(3000))
    row = judge_documents(spark.createDataFrame([(1, text, "s")], SCHEMA)).first()
    assert row.stop_word_ratio == pytest.approx(600 / 3600) and row.kept


def test_mix_meets_its_targets(spark, empty):
    sizes = {"a": 300, "b": 40, "c": 200, None: 120}
    rows = [(i, _prose(i, 1 + i % 7), s) for s, n in sizes.items() for i in range(n)] + [(9999, None, "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_sources(docs, count_words(F.col("text")), (3.0, 1.0, 2.0), budget_share=1.5, max_repeats=2)
    out = mix.drop("text").toPandas()
    out["taken"] = out.mix_size * out.repeats
    by = out.groupby("source", dropna=False).agg(size=("mix_size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert len(out) == len(rows) and by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by.target <= 2 * by["size"] + 1e-6).all() and (abs(by.taken - by.target) <= 7).all()
    written = mixing.write_out(mix)
    assert written.count() == out.repeats.sum() and written.columns == docs.columns
    assert mixing.mix_sources(empty, count_words(F.col("text")), (1.0,)).count() == 0


def test_a_rare_language_is_learnt(spark):
    # Made up for the test: 3,000 rows of one language, three of another, and one without words.
    rows = [(f"the dog and the cat are in the house {_prose(i, 2)}", "en") for i in range(3000)]
    rows += [(f"koira ja kissa ovat talossa {i}", "fi") for i in range(3)] + [("123", "xx")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), sample_rows=100)
    texts = spark.createDataFrame([("kissa ja koira",), ("the cat",), ("a quick brown dog and the fox",)], "text string")
    assert model.languages == ["en", "fi"]
    assert [r.lang_pred for r in language.predict(texts, model).collect()] == ["fi", "en", "en"]


def test_languages_are_told_apart(spark):
    rows = [("der hund und die katze sind im haus", "de"), ("the dog and the cat are in the house", "en")] * 20
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["die katze", "the catty housing", "hundekatzen", "123 !", "", None]
    out = language.predict(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [r.lang_pred for r in out] == ["de", "en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in out)
