"""Operators on pairs and lines against brute force, on tables that the tests build."""

import itertools
import random
import re

import numpy as np
import pytest

from tripmart.llm import hamming_index, html_text, language, queries
from tripmart.llm.line_dedup import LEAST_NEAR, remove_repeated_lines
from tripmart.llm.near_duplicates import Similarity, find_near_duplicates, parity

SCHEMA = "doc_id long, text string, source string"


def _edits(a: str, b: str) -> bool:
    """Whether one letter changed, added or missing turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_a_large_group_of_nearly_linked_texts(spark):
    # Made up for the test: 240 texts that share three quarters of a passage, few of them enough for a link.
    pick = random.Random(8)
    passage = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(240):
        words = list(passage)
        start = pick.randrange(60)
        for k in range(pick.choice((1, 1, 2, 5, 6, 7, 8))):
            words[(start + k) % 60] = f"x{pick.randrange(30)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both * 100 >= 85 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    out = {r.doc_id: r.component_id for r in find_near_duplicates(docs, Similarity(3, 85)).collect()}
    assert 10 < len(set(group)) < 200 and out == dict(enumerate(group))


def test_sketches_differ_no_more_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 40, 3000):
        x = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        y = np.unique(np.append(x[size // 5 :], np.uint64(77)))
        differing = np.bitwise_count(parity(x) ^ parity(y)).sum()
        assert differing <= len(np.setxor1d(x, y)) and (size == 3000 or differing > 0)


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(5)
    base = ["".join(pick.choice("abc ") for _ in range(n)) + "." for n in (18, 19, 20, 21, 24, 25, 40)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(pick.randrange(5)):
            line = pick.choice(base)
            for _ in range(pick.randrange(3)):
                at = pick.randrange(len(line))
                line = line[:at] + pick.choice(("", "z", line[at] + "y")) + line[at + 1 :]
            lines.append(line)
        texts.append("\n".join(lines))
    seen, want = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            near = any(a == line or min(len(a), len(line)) >= LEAST_NEAR and _edits(a, line) for a in seen)
            if not re.search(r"[^\x20\x09-\x0D]", line):
                kept.append(line)
                continue
            seen.append(line)
            if not near:
                kept.append(line)
        want.append("\n".join(kept))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == dict(enumerate(want))


@pytest.mark.parametrize("rows", [[], [("a text", None)], [(None, "en"), ("123", "en")]])
def test_without_labelled_words_every_language_is_unknown(spark, rows):
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([("some words",), (None,)], "text string")
    assert [r.lang_pred for r in language.predict(texts, model).collect()] == ["und", "und"]


BODY = "".join(f"<p>Paragraph {i} of the story has enough words to be read as one.</p>" for i in range(4))
STORY = "\n".join(f"Paragraph {i} of the story has enough words to be read as one." for i in range(4))


@pytest.mark.parametrize("trained_on_such", [False, True])
def test_comments_and_adverts_inside_an_article_go(spark, trained_on_such):
    # Made up for the test.
    comment = "<p>I like this article very much, thank you for writing all of it.</p>"
    inside = [
        f'<div class="comments"><h2>Comments</h2>{comment}{comment}</div>',
        f'<article class="comment">{comment}</article><article class="comment">{comment}</article>',
        '<div class="related"><ul><li><a href=1>One story</a></li><li><a href=2>Another story</a></li></ul></div>',
        '<span class="advert">Buy shoes now, two for the price of one.</span>',
    ]
    pages = [f"<html><body><nav><a href=/>Home</a></nav><article>{BODY}{x}</article></body></html>" for x in inside]
    pages += ["Plain text,  without\nany tags &amp; so on.", "", None]
    frame = spark.createDataFrame([(p,) for p in pages], "html string")
    plain = spark.createDataFrame([(f"<body><article id=a{i}>{BODY}</article></body>",) for i in range(100)], "html string")
    model = html_text.train_on(frame.union(plain) if trained_on_such else plain)
    assert [html_text.main_text(p, model) for p in pages] == [STORY] * 4 + ["Plain text, without any tags & so on.", "", ""]


def test_no_pages_give_no_texts(spark):
    none = spark.createDataFrame([], "html string")
    model = html_text.train_on(none)
    assert none.select(html_text.extract_text(spark, none.html, model)).count() == 0


def _recall(found, ids, x, k):
    wanted = found.groupby("query_id")[found.columns[2]].agg(set)
    hits = 0
    for query, near in wanted.items():
        scores = x @ x[ids == query][0]
        scores[ids == query] = -np.inf
        hits += len(near & set(ids[np.argsort(-scores)[:k]]))
    return hits / (k * len(wanted))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nine_of_ten_neighbours_are_found_in_the_tables(spark, data_root, scale):
    found = queries.nearest_vectors(spark, f"{data_root}/{scale}").toPandas()
    rows = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").where(hamming_index.usable("embedding")).toPandas()
    assert _recall(found, rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_list()).astype(float), 20) >= 0.9


def test_neighbours_of_vectors_of_unequal_length(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((1500, 16)) * rng.lognormal(0, 1, (1500, 1))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    codes = hamming_index.fit_codes(vectors, "v", bits=128)
    found = hamming_index.search(vectors.where("id % 20 = 0"), vectors, codes, "id", "v", 10).toPandas()
    assert _recall(found, np.arange(1500), x, 10) >= 0.9
