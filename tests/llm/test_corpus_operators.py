"""Pages, packing, token counts, near copies, contamination and search on rows made up for the tests."""

import os
import re

import numpy as np
import xxhash
from tokenizers import Tokenizer

from hammerprice.llm import components, decontamination, html_text, packing, rotated_codes, simhash, token_counts

ODD = [(1, "Hello, World! it's 42 times", 7), (2, None, 7), (3, "", 7), (3, "", 7), (None, "a b", 7), (5, "x" * 60_000, 7),
       (6, "tab\tand\x1cfile separator <|endoftext|> é", 7), (7, "word " * 5_000, 7)]
COLUMNS = "doc_id long, text string, score int"


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_rebuild_every_document(spark):
    docs = spark.createDataFrame(ODD, COLUMNS)
    rows = packing.pack(docs, tokenizer()).collect()
    assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0 for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    plain = Tokenizer.from_file(tokenizer())
    for doc_id, text, _ in ODD:
        copies = sum(d == doc_id for d, _, _ in ODD)
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == (plain.encode(text or "", add_special_tokens=False).ids + [1]) * copies
        assert {r.doc_tokens for r in own} == {len(ids) // copies}
    assert packing.pack(docs.filter("false"), tokenizer()).count() == 0


def test_buckets_hold_equal_lengths(spark, tmp_path):
    packing.write_buckets(packing.pack(spark.createDataFrame(ODD, COLUMNS), tokenizer()), str(tmp_path / "b"))
    back = spark.read.parquet(str(tmp_path / "b"))
    assert back.filter("length(ids) != 4 * length").count() == 0 and back.count() > 0


def test_token_counts_match_all_splits():
    scores = token_counts.zipf_scores([b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"cab"])

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[:-n]), scores.get(word[-n:])) for n in range(1, len(word) + 1)]
        return max((s + own, k - 1) for (s, k), own in options if own is not None)

    trie = token_counts.PrefixTrie(scores)
    random = np.random.default_rng(3)
    for word in ["", *("".join(random.choice(list("abc"), random.integers(1, 9))) for _ in range(200))]:
        assert trie.count(word.encode()) == -best(word.encode())[1]


def test_token_counts_of_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scores = token_counts.zipf_scores(token_counts.read_ranks(path))
    trie, small = token_counts.PrefixTrie(scores), token_counts.PrefixTrie(scores, most_nodes=5)
    for _, text, _ in ODD:
        whole = sum(trie.count(t.encode()) for t in token_counts.PRE_TOKEN.findall(text or ""))
        assert trie.count_text(text) == small.count_text(text) == whole


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints_match_their_definition():
    for text in [t for _, t, _ in ODD] + ["One two THREE four five É six", "ONE", " \n "]:
        assert simhash.fingerprint(text) % (1 << 64) == simple_fingerprint(text)


def brute_components(values, most):
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            root[a] = min([root[a], *(root[b] for b in values if bin((a ^ b) % (1 << 64)).count("1") <= most)])
    return root


def test_links_keep_all_components(spark):
    random = np.random.default_rng(4)
    seeds = random.integers(-2**63, 2**63 - 1, 6)
    values = {0, -1, -2**63}
    for seed in seeds.tolist():
        for _ in range(12):
            flips = sum(1 << int(b) for b in random.choice(64, random.integers(0, 6), replace=False))
            values.add(((seed % (1 << 64)) ^ flips) - (1 << 64) * (((seed % (1 << 64)) ^ flips) >> 63))
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    for most, crowd in ((4, 1_000), (4, 1), (3, 1), (3, 1_000)):
        links = simhash.links(prints, most, crowd)
        assert all(bin((r.a ^ r.b) % (1 << 64)).count("1") <= most for r in links.collect())
        found = {r.node: r.root for r in components.connected_components(links).collect()}
        assert {v: found.get(v, v) for v in values} == brute_components(sorted(values), most)


def test_components_of_long_chains(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(0, 120) if i != 60] + [(7, 7), (500, 400), (400, 500)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 61 for i in range(61, 121)}, 400: 400, 500: 400}


def test_one_document_of_each_group_is_kept(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text, 1), (4, text.upper(), 1), (5, text + " end", 1), (6, "other words stand here now", 1), (8, None, 1), (7, " ", 1),
            (6, "other words stand here now", 1), (None, text, 1)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(9, 4), (4, 4), (5, 4), (6, 6), (8, 7), (7, 7), (None, 4)}
    assert sorted(r.doc_id for r in found if r.kept) == [4, 6, 6, 7]
    assert simhash.near_duplicates(spark.createDataFrame([], COLUMNS)).count() == 0


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_contamination(docs, items, window=13):
    def words(text):
        return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    out = []
    for doc_id, text, _ in docs:
        own, hit, names = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(len(w), window)
            windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(own) - n + 1) if w else ():
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(str(item_id))
        out.append((str(doc_id), len(own), len(hit), tuple(sorted(names)), len(hit) > 0 and 20 * len(hit) >= len(own)))
    return sorted(out)


def test_contamination_matches_a_plain_search(spark):
    random = np.random.default_rng(5)
    vocabulary = ["the", "of", "É", "é", "x1", *(f"w{i}" for i in range(12))]
    passage = [" ".join(random.choice(vocabulary, 30)) for _ in range(6)]
    items = [(i, p) for i, p in enumerate(passage)] + [(20, "rare Pair"), (21, "solo"), (22, None), (23, "..."), (10, passage[0]), (10, passage[0])]
    docs = []
    for i in range(60):
        text = " ".join(random.choice(vocabulary, random.integers(0, 60))).split()
        p = passage[i % 6].split()
        a = int(random.integers(0, 20))
        docs.append((i, ", ".join(text + p[a:a + int(random.integers(10, 30))] + text[:5]).replace("the", "THE"), 1))
    docs += [(100, None, 1), (101, "", 1), (102, "!Rare-pair!", 1), (103, "Solo", 1), (103, "Solo", 1), (104, "...", 1), (None, passage[1], 1)]
    got = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string, n int"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got) == brute_contamination(docs, items)
    none = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string, n int"),
                                         spark.createDataFrame([], "item_id long, text string"))
    assert none.count() == len(docs) and none.filter("contaminated or n_hit > 0").count() == 0


def test_proximity_matches_equal_a_plain_search(spark):
    random = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(random.choice(vocabulary, 7))) for i in range(5)] + [(9, "solo"), (10, None)]
    docs = [(100, None), (101, ""), (102, "a Solo b")]
    for i in range(60):
        mixed = [*random.permutation(items[i % 5][1].split()), *random.choice(vocabulary, random.integers(0, 5))]
        docs.append((i, " ".join([*random.choice(vocabulary, 9), *random.permutation(mixed), *random.choice(vocabulary, 9)])))
    want = set()
    for doc_id, text in docs:
        words = (text or "").lower().split()
        for item_id, item in items:
            own = (item or "").split()
            n = min(5, len(own))
            windows = [set(own[i:i + n]) for i in range(len(own) - n + 1)] if own else []
            want |= {(doc_id, item_id) for w in windows for s in range(len(words)) if w <= set(words[s:s + n + 2])}
    got = decontamination.proximity_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"), window=5, slack=2)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 30


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h2>Site name</h2></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site.</div><div class="ad">Buy now</div>
<{tag}><h1>Title &amp; more</h1><p><b>First   paragraph&nbsp;of the story, which is long enough to count.<br>Next line.<p>As.</p>
<div class="ad"><p>Buy more</p></div><p>Last paragraph with a <a href="x">link</a> in it, and some more words.</p>
<section class="comments"><p>Reader: I disagree with every word of this long and winding article.</p></section></{tag}>
<aside>More stories</aside><form><label>Mail</label><input></form><footer>&copy; Site &middot; Imprint</footer></body></html>"""


def test_main_text_of_pages(spark):
    want = ("Title & more\nFirst paragraph of the story, which is long enough to count. Next line.\nAs.\n"
            "Last paragraph with a link in it, and some more words.")
    for tag in ("article", "main", "div"):
        assert html_text.main_text(PAGE.format(tag=tag)) == want
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("<article><p>cut o") == "cut o"
    assert len(html_text.main_text("<article><p>" + "word " * 50_000)) == 249_999
    paragraphs = ["long " * 40, "long " * 40, "long " * 40, "One.", "Two.", "Three.", "long " * 40, "long " * 40, "long " * 40]
    assert html_text.main_text("".join(f"<div><p>{p}</p></div>" for p in paragraphs)) == "\n".join(map(str.strip, paragraphs))
    df = spark.createDataFrame([(PAGE.format(tag="article"),), (None,)], "html string")
    assert {r[0] for r in df.select(html_text.main_texts(df.html)).collect()} == {want, ""}


def test_search_reaches_nearly_all_neighbours(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(1_500, 32)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5_000, None, "x"), (5_100, [0.0] * 32, "x"), (5_200, [float("nan")] * 32, "x"), (5_300, [None] * 32, "x"), (5_400, [1.0] * 3, "x")]
    df = rotated_codes.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string"))
    rotation = rotated_codes.fit(df)
    index = rotated_codes.encode(df, rotation)
    queries = df.filter("vec_id % 100 = 0")
    for per_pass in (4_096, 4):
        got = rotated_codes.nearest(index, queries, rotation, 10, queries_per_pass=per_pass).toPandas()
        assert set(got.query_id) == set(range(0, 1_500, 100)) and (got.groupby("query_id").size() == 10).all()
        right = 0
        for q, mine in got.groupby("query_id"):
            d = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
            d[q] = np.inf
            right += len(set(np.lexsort((np.arange(len(d)), d))[:10]) & set(mine.vec_id))
            assert np.allclose(mine.sort_values("rank").score, d[mine.sort_values("rank").vec_id])
        assert right / len(got) >= 0.9
    few = rotated_codes.nearest(index.filter("vec_id < 4"), queries.filter("vec_id = 0"), rotation, 10)
    assert few.count() == 3


def test_labels_inside_an_article_must_name_no_content():
    page = ("<body><article><p>{0}</p><section id='notice-of-the-court'><p>The court gives notice of the sale.</p></section>"
            "<p class='share-price'>The share price rose a little.</p><div class='share-buttons'>Tell a friend</div>"
            "<div class='related-posts'>Read this next</div></article></body>").format("Some long text of the article. " * 9)
    text = html_text.main_text(page)
    assert "notice of the sale" in text and "price rose" in text and "friend" not in text and "next" not in text
